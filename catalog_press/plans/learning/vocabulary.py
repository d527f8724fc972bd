"""Extract word features for each table from its table and column names and comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from catalog_press.functions.text import words
from catalog_press.sources.workspace import store

# A table's own name and comment are a stronger signal of its subject than those of any one column.
_TABLE_WORD_WEIGHT = 3


def extract_weighted_words(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return a ``weight`` per ``gdid`` and ``word`` for one day, based on where the word occurs, not how often."""
    table_text = tables.selectExpr(
        "gdid", "concat_ws(' ', table_name, table_comment) AS text", "true AS is_own"
    )
    column_text = columns.selectExpr(
        "table_gdid", "concat_ws(' ', column_name, column_comment)", "false"
    )
    occurrences = (
        table_text.union(column_text)
        .filter("gdid IS NOT NULL")
        .withColumn("word", explode(words("text")))
    )
    weight = expr(
        f"{_TABLE_WORD_WEIGHT} * int(bool_or(is_own)) + int(bool_or(NOT is_own)) AS weight"
    )
    return store(occurrences.groupBy("gdid", "word").agg(weight)).rows
