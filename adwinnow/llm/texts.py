"""Text column expressions, and helpers for referencing documents without shuffling their text."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from adwinnow.operators.joins import split_by_bloom_filter
from adwinnow.operators.ordering import first_per_key
from adwinnow.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if used in a higher-order function."""
    return transform(array(value), lambda x: body(x))[0]


def text_digest() -> Column:
    """Return the SHA-256 hash of ``text`` as ``digest``. Null is hashed as the empty string."""
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def document_key() -> Column:
    """Return ``key``, a composite join key of ``doc_id`` and the text's ``digest``.

    Results are joined back to documents on this key because ``doc_id`` may be null or duplicated.
    """
    return struct("doc_id", text_digest()).alias("key")


def distinct_texts(summaries: DataFrame) -> DataFrame:
    """Deduplicate rows by text digest. All columns other than ``key`` must depend only on the text.

    Each output row has the ``key`` with the lowest ID, the number of ``copies`` and a new ``node`` ID.
    """
    value_cols = [name for name in summaries.columns if name != "key"]
    texts = summaries.groupBy("key.digest").agg(
        F.min("key.doc_id").alias("doc_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in value_cols),
    )
    return assign_node_ids(
        texts.select(struct("doc_id", "digest").alias("key"), "copies", *value_cols)
    )


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID to each row. Materializing keeps IDs stable when tasks are rerun."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def join_texts(docs: DataFrame, keyed_rows: DataFrame) -> DataFrame:
    """Join ``text`` onto rows by document ``key``, pruning other documents with a Bloom filter."""
    keyed_rows = materialize(keyed_rows)
    candidates, _ = split_by_bloom_filter(
        docs.select("doc_id", "text"), keyed_rows.select("key.doc_id"), "doc_id"
    )
    texts = candidates.select(document_key(), text_or_empty().alias("text"))
    return texts.dropDuplicates(["key"]).join(keyed_rows, "key")


def select_kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one full row for each ``key`` marked ``kept``. ``verdicts`` must cover every row.

    A Bloom filter lets unique, kept rows bypass the shuffle.
    """
    flagged_keys = materialize(
        verdicts.groupBy("key", "kept").count().filter("count > 1 OR NOT kept")
    )
    row_struct = struct("*").alias("row")
    keyed_docs = docs.select(
        row_struct, "doc_id", document_key(), row_hash().alias("content")
    )
    candidates, passthrough = split_by_bloom_filter(
        keyed_docs, flagged_keys.select("key.doc_id"), "doc_id"
    )
    deduplicated = first_per_key(candidates, ["key"], ["content"])
    retained = deduplicated.join(flagged_keys.filter("NOT kept"), "key", "left_anti")
    return passthrough.select("row.*").union(retained.select("row.*"))


def row_hash() -> Column:
    """Return a hash of all columns, for use as a deterministic tiebreaker."""
    return xxhash64(struct("*").cast("string"))
