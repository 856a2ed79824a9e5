"""Log template mining.

Values with a recognisably variable format are masked first. Of the remaining words, frequent ones
become a template's fixed text and rare ones its parameters, as in Vaarandi's event log clustering
(2003). JSON field order is ignored, consistent with the field extraction patterns. Lines are only
grouped, never compared pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_divide,
    when,
)

from linework.functions.events import EVENT_ID_PATTERN
from linework.operators.joins import skew_safe_left_join
from linework.storage.scratch import checkpoint_with

WILDCARD = "<*>"

# Applied in order. Quoted values keep their quotes so that truncated values remain recognisable.
_MASKS = (
    (r'("\s*+:\s*+")(?:[^"\\]++|\\.?+)*+', "$1<text>"),
    (r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:[.,]\d++)?Z?)?", "<time>"),
    (r"(?<![\p{L}\d_])-?\d++(?![\p{L}_])(?:\.\d++(?![\p{L}_]))*+", "<number>"),
    (r'(?<![\p{L}\d_])[\p{L}_]*+\d[\p{L}\d_]*+(?!"\s*:)', "<id>"),
)
_WORD_CHARACTER = r"[^\s\p{Punct}]"
# Field names and masks are separate tokens so that they are never treated as rare words.
_TOKEN_PATTERN = rf'(?s)"[^"]*+"(?=\s*+:)|<[a-z]++>|{_WORD_CHARACTER}++|.'
_WILDCARD_RUN = r"<\*>(?:[\s./_-]*+<\*>)++"
_FLAT_OBJECT = r"\A([^{}]*+\{)([^{}\[\]]*+)(\}[^{}]*+)\z"
_FIELD_SEPARATOR = r',\s*+(?=")'
_ID_FIELD = r'(?i)("event[_-]?id")\s*:\s*("<text>"|<number>)'


def _mask_line(line_col: str) -> Column:
    masked = col(line_col)
    for pattern, mask in _MASKS:
        masked = regexp_replace(masked, pattern, mask)
    return masked


def _with_sorted_fields(template: Column) -> Column:
    """Sort the fields of a complete, flat JSON object by name. Other templates are unchanged."""
    prefix, body, suffix = (
        regexp_extract(template, _FLAT_OBJECT, group) for group in (1, 2, 3)
    )
    fields = array_sort(split(body, _FIELD_SEPARATOR))
    sorted_body = call_function(
        "array_join", fields, regexp_extract(body, _FIELD_SEPARATOR, 0)
    )
    return when(body != "", concat(prefix, sorted_body, suffix)).otherwise(template)


def _summarise(df: DataFrame, group_key: Column) -> DataFrame:
    return df.groupBy(group_key).agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
        F.min("example").alias("example"),
    )


def learn_templates(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return each ``template`` with its ``n_lines``, ``share``, time range and an ``example``.

    Every line belongs to exactly one template.

    Args:
        min_share: Minimum fraction of lines a word must appear in to count as fixed text. It must
            also appear in at least two lines.
    """
    line_stats = lines.select(
        lit(1).alias("n_lines"),
        col("landed_at").alias("first_landed"),
        col("landed_at").alias("last_landed"),
        col("line").alias("example"),
    )
    masked_df, metrics = checkpoint_with(
        _summarise(line_stats, _mask_line("example").alias("shape")).withColumn(
            "shape_no", monotonically_increasing_id()
        ),
        n_lines=coalesce(F.sum("n_lines"), lit(0)),
    )

    def is_word(token: Column) -> Column:
        return token.rlike(rf"\A{_WORD_CHARACTER}")

    tokens = regexp_extract_all("shape", lit(_TOKEN_PATTERN), 0)
    word_occurrences = masked_df.select(
        "shape_no",
        "n_lines",
        explode(array_distinct(F.filter(tokens, is_word))).alias("word"),
    )
    frequent_words = (
        word_occurrences.groupBy("word")
        .agg(F.sum("n_lines").alias("support"))
        .filter(col("support") >= max(2, min_share * metrics["n_lines"]))
    )
    # Each collected list is bounded by the number of words in a single line.
    fixed_words = (
        skew_safe_left_join(
            word_occurrences, frequent_words, ["word"], spread_by=["shape_no"]
        )
        .filter(col("support").isNotNull())
        .groupBy("shape_no")
        .agg(collect_list("word").alias("fixed"))
    )

    def mask_rare_word(token: Column) -> Column:
        return when(~is_word(token) | array_contains("fixed", token), token).otherwise(
            WILDCARD
        )

    raw_template = array_join(transform(tokens, mask_rare_word), "")
    templates = masked_df.join(fixed_words, "shape_no", "left").withColumn(
        "template", regexp_replace(raw_template, _WILDCARD_RUN, WILDCARD)
    )
    return _summarise(
        templates, _with_sorted_fields(col("template")).alias("template")
    ).select(
        "template",
        "n_lines",
        try_divide("n_lines", lit(metrics["n_lines"])).alias("share"),
        "first_landed",
        "last_landed",
        "example",
    )


def describe_unmatched(lines: DataFrame, pattern: str = EVENT_ID_PATTERN) -> DataFrame:
    """Run :func:`learn_templates` on the lines that do not match the ID pattern.

    If a template contains an event ID with different spelling, spacing or type, ``id_pattern`` is a
    regex that extracts it in capture group 1.
    """
    name, value = (regexp_extract("template", _ID_FIELD, group) for group in (1, 2))
    capture = when(value == "<number>", "(-?[0-9]+)").when(value != "", '"(.*?)"')
    templates = learn_templates(lines.filter(~col("line").rlike(pattern)))
    return templates.withColumn("id_pattern", concat(name, lit(r"\s*:\s*"), capture))
