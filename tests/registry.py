"""Query name -> library function, as the tests address them."""

from __future__ import annotations

from pumpline.plans import bronze, checks, gold, insights, refresh, silver

MODULES = (bronze, silver, gold, checks, refresh, insights)


def query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)
