"""Log template mining, with no prior knowledge of which words are parameters.

1. Numbers are masked. The masked line is its *shape*; there are far fewer shapes than logs.
2. Multi-word shapes that differ in exactly one word share that word's *context*. A context with many distinct
   words is a parameter. Contexts are hashed and grouped, which avoids pairwise comparison of shapes.
3. A word that often appears as a parameter is a *value*, such as a tenant name. It only counts as one next to the
   same neighbour or in a list of values, so ``payment failed`` does not affect ``login failed``.
4. Parameters and values are replaced with ``<*>`` and lists of them collapse to one ``<*>``, but every line keeps
   a literal word. Repeated lines within a message, such as masked stack frames, are deduplicated.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.functions.text import mask_numbers
from logweir.operators.joins import as_lookup, join_lookup
from logweir.session import materialize

WILDCARD = "<*>"

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}\p{So}][\p{L}\p{N}\p{M}\p{So}-]*+"
_TOKEN_PATTERN = rf"{_WORD_PATTERN}|[^\p{{L}}\p{{N}}\p{{M}}\p{{So}}]++"
_REPEATED_WILDCARD_PATTERN = r"(?<=<\*>),? <\*>"


def assign_templates(logs_df: DataFrame, min_variants: int = 4) -> DataFrame:
    """Add each message's mined ``template`` and ``template_id``. Both are null if the message is null.

    A word is a parameter if at least ``min_variants`` distinct words occur in its position.
    """
    masked_df = logs_df.withColumn("_shape", mask_numbers(F.col("message"), WILDCARD))
    shapes_df = materialize(masked_df.select("_shape").dropna().distinct())
    templated_df = join_lookup(
        masked_df, _message_templates(shapes_df, min_variants), "_shape"
    )
    template_id = F.when(F.col("template").isNotNull(), F.xxhash64("template"))
    return templated_df.select(
        *logs_df.columns, template_id.alias("template_id"), "template"
    )


def _message_templates(shapes_df: DataFrame, min_variants: int) -> DataFrame:
    """Return the ``template`` of each message ``_shape``. Lines and words reference their source text by hash."""
    messages_df = shapes_df.withColumn("message", _text_digest("_shape"))
    lines_df = messages_df.select(
        "message",
        F.posexplode(F.array_distinct(F.split("_shape", "\n"))).alias("place", "text"),
    )
    ordered_lines = F.sort_array(F.collect_list(F.struct("place", "template")))[
        "template"
    ]
    templates_df = (
        lines_df.join(
            _line_templates(lines_df.select("text").distinct(), min_variants), "text"
        )
        .groupBy("message")
        .agg(F.array_join(F.array_distinct(ordered_lines), "\n").alias("template"))
    )
    return messages_df.join(templates_df, "message").select("_shape", "template")


def _line_templates(lines_df: DataFrame, min_variants: int) -> DataFrame:
    """Return the ``template`` of each distinct line ``text``."""
    token_array = F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    tokenised_df = materialize(
        lines_df.withColumns({"line": _text_digest("text"), "tokens": token_array})
    )
    tokens_df = materialize(_mark_parameters(tokenised_df, min_variants))
    masked_token = F.when(F.col("is_variable"), WILDCARD).otherwise(F.col("token"))
    ordered_tokens = F.sort_array(
        F.collect_list(F.struct("place", masked_token.alias("token")))
    )["token"]
    templates_df = (
        _mark_variables(tokens_df, min_variants)
        .groupBy("line")
        .agg(
            F.regexp_replace(
                F.array_join(ordered_tokens, ""), _REPEATED_WILDCARD_PATTERN, ""
            ).alias("template")
        )
    )
    return tokenised_df.join(templates_df, "line", "left").select(
        "text", F.coalesce("template", "text").alias("template")
    )


def _mark_parameters(tokenised_df: DataFrame, min_variants: int) -> DataFrame:
    """Return one row per ``token`` with its ``line``, ``place``, ``neighbour``, ``is_word`` and ``is_parameter``."""
    # The line hash is the XOR of its token hashes, so one more XOR removes any single token from it.
    token_hashes = F.transform(
        "tokens", lambda token, position: F.xxhash64(token, position)
    )
    line_hash = F.aggregate(
        token_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    neighbour = F.coalesce(
        F.lag("token").over(_line_words_window()),
        F.lead("token").over(_line_words_window()),
    )
    tokens_df = materialize(
        tokenised_df.withColumn("whole", line_hash)
        .select("line", "whole", F.posexplode("tokens").alias("place", "token"))
        .withColumn("is_word", F.col("token").rlike(f"^{_WORD_PATTERN}"))
        .withColumns(
            {
                "context": F.col("whole").bitwiseXOR(F.xxhash64("token", "place")),
                "neighbour": neighbour,
            }
        )
    )
    parameters_df = (
        tokens_df.filter("is_word and neighbour is not null")
        .groupBy("context")
        .agg((F.count("*") >= min_variants).alias("is_parameter"))
        .filter("is_parameter")
    )
    return tokens_df.join(as_lookup(parameters_df), "context", "left").drop(
        "context", "whole"
    )


def _mark_variables(tokens_df: DataFrame, min_variants: int) -> DataFrame:
    """Add ``is_variable``, true for parameters, values next to a known neighbour, and runs of three or more values."""
    for name, keys in {
        "is_value": ["token"],
        "is_value_here": ["token", "neighbour"],
    }.items():
        tokens_df = tokens_df.join(
            as_lookup(_values(tokens_df, keys, min_variants).toDF(*keys, name)),
            keys,
            "left",
        )
    flags = [
        F.lag("is_value", offset).over(_line_words_window()) for offset in range(-2, 3)
    ]
    in_value_list = flags[2] & (
        (flags[0] & flags[1]) | (flags[1] & flags[3]) | (flags[3] & flags[4])
    )
    varies = F.coalesce(
        F.col("is_parameter") | F.col("is_value_here") | in_value_list, F.lit(False)
    )
    all_vary = F.bool_and("varies").over(Window.partitionBy("line", "is_word"))
    is_first = F.row_number().over(_line_words_window()) == 1
    return tokens_df.withColumn("varies", varies).withColumn(
        "is_variable", F.col("varies") & ~(all_vary & is_first)
    )


def _values(tokens_df: DataFrame, keys: list[str], min_variants: int) -> DataFrame:
    """Find words, grouped by ``keys``, that are parameters in at least ``min_variants`` or half of their lines."""
    parameter_count = F.count("is_parameter")
    return (
        tokens_df.filter("is_word")
        .groupBy(*keys, "line")
        .agg(F.max("is_parameter").alias("is_parameter"))
        .groupBy(*keys)
        .agg(
            (
                (parameter_count >= min_variants)
                | (2 * parameter_count >= F.count("*"))
            ).alias("is_value")
        )
        .filter("is_value")
    )


def _line_words_window() -> WindowSpec:
    return Window.partitionBy("line", "is_word").orderBy("place")


def _text_digest(text_col: str) -> Column:
    """Return the 16-byte MD5 digest of a text column, for use as a fixed-size key."""
    return F.unhex(F.md5(text_col))
