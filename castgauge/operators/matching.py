"""Finding which of many patterns occur in which of many texts, without comparing every pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    left,
    lit,
    lower,
    sequence,
    substring,
    when,
)

from castgauge.functions.text import first_match
from castgauge.operators.joins import lookup_join
from castgauge.session import get_parallelism

# A pattern is indexed under its opening, cut to the longest of these widths that it fills.
_PREFIX_LENGTHS = (16, 4, 1, 0)


def find_candidate_matches(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """The rows of `texts`, once for each stretch of their `text` that could be a pattern, with it as `pattern`.

    Every occurrence of every `pattern` is among them, so an equi-join on `pattern` gives exactly the matches. A
    stretch qualifies if some pattern has its opening and its length. The work per text is therefore bounded by the
    text alone, however many patterns open alike. Openings only narrow the search: patterns match in full.
    """
    length = F.length("pattern")
    width = first_match(
        {width: width for width in _PREFIX_LENGTHS}, lambda width: length >= width
    )
    openings = patterns.groupBy(left("pattern", width).alias("_opening")).agg(
        collect_set(length).alias("_lengths")
    )
    widths = patterns.agg(collect_set(width)).first()[0]

    text = col("text")
    start = col("_start")
    # Each text becomes many rows, so the texts are spread first rather than merged by their size.
    stretches = (
        texts.repartition(get_parallelism(texts.sparkSession), *texts.columns)
        .withColumn("_width", explode(lit(widths).cast("array<int>")))
        .filter(F.length(text) >= col("_width"))
        .withColumn(
            "_start", explode(sequence(lit(1), F.length(text) - col("_width") + 1))
        )
        .withColumn("_opening", substring(text, start, col("_width")))
    )
    return (
        lookup_join(stretches, openings, ["_opening"], texts.columns)
        .withColumn("_length", explode("_lengths"))
        .filter(start + col("_length") - 1 <= F.length(text))
        .select(*texts.columns, substring(text, start, col("_length")).alias("pattern"))
    )


def match_titles(names: DataFrame, datasets: DataFrame) -> DataFrame:
    """The `dataset_id` for each lower-case `name` that matches a title.

    An equal title goes before one that merely contains the name, and among several the lowest id wins.
    """
    patterns = names.select(col("name").alias("pattern")).distinct()
    titles = datasets.groupBy(lower("title").alias("text")).agg(
        F.min("dataset_id").alias("dataset_id")
    )
    equal = when(col("text") == col("pattern"), col("dataset_id"))
    best = find_candidate_matches(titles, patterns).groupBy("pattern")
    best = best.agg(coalesce(F.min(equal), F.min("dataset_id")).alias("dataset_id"))
    return best.join(patterns, "pattern").withColumnRenamed("pattern", "name")
