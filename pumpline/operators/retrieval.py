"""Finding daily chunks: vectors for similarity search, and the chunks that answer a question."""

from __future__ import annotations

import re

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.session import stored

# Words that may stand between the parts of a sensor's name in a Spanish question.
LINK_WORDS = r"\W+(?:(?:de|del|la|el)\W+)*"


def chunk_embeddings(chunks: DataFrame, size: int = 256) -> DataFrame:
    """Each chunk with a unit vector of ``size`` numbers: ``id, pozo, numero_equipo, fecha, embedding``.

    The terms are the well and each sensor with the whole part of its values, weighted by
    how rare they are, so days on which sensors read alike lie close together.
    """
    levels = F.regexp_extract_all("content", F.lit(r"\| (.+: -?\w+)"), F.lit(1))
    terms = chunks.select("id", "pozo", "numero_equipo", "fecha", F.array_append(levels, F.col("pozo")).alias("terms"))
    steps = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=size),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="unit"),
    ]
    vectors = Pipeline(stages=steps).fit(terms).transform(terms)
    return vectors.select("id", "pozo", "numero_equipo", "fecha", vector_to_array("unit", "float32").alias("embedding"))


def plain_text(text: Column) -> Column:
    """Lower-case text without accents, whether composed or decomposed."""
    return F.translate(F.regexp_replace(F.lower(text), r"\p{M}", ""), "áéíóúüñ", "aeiouun")


def _sensors_named(question: Column, sensors: list[str]) -> Column:
    """The sensors whose name parts follow one another in the question."""
    def pattern(sensor: str) -> str:
        return r"\b" + LINK_WORDS.join(map(re.escape, re.findall(r"[^\W_]+", sensor))) + r"\b"

    named = [F.when(question.rlike(pattern(s)), F.lit(s)) for s in sensors]
    return F.array_compact(F.array(*named)) if named else F.array().cast("array<string>")


def chunk_retrieval(chunks: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` chunks that best answer each question: ``question_id, rank, id, sensors, content``.

    A well or a day named in the question must match; chunks with more of the named sensors
    come first, then later days. A question that names only sensors gets their latest chunks;
    one that names nothing known, or is null, gets none.
    """
    found = F.array_sort(F.array_distinct(F.regexp_extract_all("content", F.lit(r"\| (.+): "), F.lit(1))))
    # Finding the sensors reads every line of every chunk, so it is done once.
    index = stored(chunks.select("id", "pozo", "fecha", found.alias("has")), "chunk-index")
    by_sensor = index.withColumn("sensor", F.explode("has"))
    # One name per sensor column of the lake.
    sensors = sorted(r.sensor for r in by_sensor.select("sensor").distinct().collect())

    text = plain_text(F.col("question"))
    days = F.regexp_extract_all(text, F.lit(r"\b(\d{4}-\d{2}-\d{2})\b"), F.lit(1))
    wells = F.regexp_extract_all(text, F.lit(r"(?<![\d:-])(\d{3,})(?![\d-])"), F.lit(1))
    asked = (
        questions.select("question_id", _sensors_named(text, sensors).alias("wanted"), days.alias("days"), wells.alias("wells"))
        .withColumn("well", F.explode_outer("wells"))
        .select("question_id", "wanted", "well", F.explode_outer("days").alias("day"))
        .withColumn("day", F.expr("try_cast(day AS date)"))
    )
    in_well = asked.where("well IS NOT NULL").join(
        index, (F.col("well") == F.col("pozo")) & (F.col("day").isNull() | (F.col("day") == F.col("fecha")))
    )
    on_day = asked.where("well IS NULL AND day IS NOT NULL").join(index, F.col("day") == F.col("fecha"))
    # Chunks with the same sensors differ only in their day, so the latest k of each set of sensors hold the best k.
    latest = Window.partitionBy("has").orderBy(F.desc("fecha"), "id")
    newest = index.withColumn("n", F.row_number().over(latest)).where(F.col("n") <= k).withColumn("sensor", F.explode("has"))
    by_name = asked.where("well IS NULL AND day IS NULL").withColumn("sensor", F.explode("wanted")).join(newest, "sensor")

    columns = ["question_id", "id", "fecha", F.array_intersect("wanted", "has").alias("sensors")]
    matches = in_well.select(*columns).unionByName(on_day.select(*columns)).unionByName(by_name.select(*columns))
    best = Window.partitionBy("question_id").orderBy(F.desc(F.size("sensors")), F.desc("fecha"), "id")
    ranked = matches.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    # Stored, the answers have a known size: if they are few, they go to the chunks' texts instead of the texts to them.
    ranked = stored(ranked.select("question_id", "rank", "id", "sensors"), "answers")
    return ranked.join(chunks.select("id", "content"), "id").select("question_id", "rank", "id", "sensors", "content")
