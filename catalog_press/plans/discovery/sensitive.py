"""Detect columns that may contain personally identifiable information (PII)."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    rlike,
    struct,
    when,
)

from catalog_press.functions.text import null_if_empty
from catalog_press.operators.skew import HotKeys
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.snapshots import Source, open_snapshots

# Keywords that suggest PII; the last two are Chinese for mobile phone and e-mail.
PERSONAL_DATA_KEYWORDS = (
    "phone",
    "mobile",
    "email",
    "address",
    "birthday",
    "passport",
    "password",
    "手机",
    "邮箱",
)


def find_keyword_columns(
    tables: DataFrame, columns: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Return each column's keyword matches and table owner for one day, checking ``name`` before ``comment``.

    Keywords made of ASCII letters must match a whole run of such letters, ignoring case: ``phone`` matches
    ``Phone2`` but not ``headphone``. All other keywords match as substrings.
    """
    column_key = ["table_gdid", "column_name"]
    # Prefilter with a single regex to discard nearly all rows before matching keywords individually.
    prefilter_pattern = f"(?i){'|'.join(map(re.escape, keywords))}"
    candidates = columns.dropna(subset=column_key).filter(
        concat_ws(" ", "column_name", "column_comment").rlike(prefilter_pattern)
    )
    matches = (
        candidates.select(*column_key, inline(array(*map(_match_keyword, keywords))))
        .filter("found_in IS NOT NULL")
        .distinct()
    )
    owners = tables.groupBy(col("gdid").alias("table_gdid")).agg(
        F.min(null_if_empty("owner_name")).alias("owner_name")
    )
    return HotKeys.find(columns, ["table_gdid"]).join(matches, owners, "left")


def sensitive_columns(
    spark: SparkSession,
    source: Source,
    day: str = REPORT_DAY,
    keywords: Sequence[str] = PERSONAL_DATA_KEYWORDS,
) -> DataFrame:
    """Return columns whose name or description suggests PII, with the table owner who should review them."""
    snapshots = open_snapshots(spark, source).on(day)
    return find_keyword_columns(snapshots.tables, snapshots.columns, keywords)


def _match_keyword(keyword: str) -> Column:
    is_ascii_word = keyword.isascii() and keyword.isalpha()
    pattern = lit(
        f"(?i)(?<![a-z]){keyword}(?![a-z])" if is_ascii_word else re.escape(keyword)
    )
    found_in = when(rlike("column_name", pattern), "name").when(
        rlike("column_comment", pattern), "comment"
    )
    return struct(lit(keyword).alias("keyword"), found_in.alias("found_in"))
