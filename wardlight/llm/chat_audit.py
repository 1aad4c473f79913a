"""Counts and checksums of formatted conversations, used to verify that no data was lost."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema

from wardlight.llm.chat import ChatTemplate, extract_loss_text, parse_turns

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_ROWS_PER_BATCH = 4096


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarise `format_conversations` output per `conv_id`, using only its text and loss spans.

    `turns_sha256` hashes each turn's role and text, each followed by a line feed. `loss_sha256`
    and `loss_chars` cover the unescaped text in the loss spans. `formatted_chars` is the length of
    the full formatted text.

    Single-part conversations are hashed before the shuffle. A digest cannot be computed in
    parallel, so the parts of a longer one are streamed in order through one task, without being
    held in memory together.
    """
    turns = parse_turns(col("text"), template)
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed_df = formatted.select(
        "*",
        lines.alias("lines"),
        extract_loss_text(col("text"), col("loss_spans")).alias("masked"),
    )
    parts_df = parsed_df.selectExpr(
        "conv_id",
        "bigint(size(lines)) AS n_turns",
        "if(is_whole, sha2(concat_ws('', lines), 256), concat_ws('', lines)) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "if(is_whole, sha2(masked, 256), masked) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "part",
        "is_whole",
    )
    schema = parts_df.drop("part", "is_whole").schema

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        merged_rows = (
            _merge_parts(parts) for _, parts in groupby(rows, itemgetter("conv_id"))
        )
        for batch_rows in batched(merged_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(batch_rows), to_arrow_schema(schema))

    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_partition, schema)
    )


def _merge_parts(parts: Iterator[dict[str, Any]]) -> dict[str, Any]:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
    for part in parts:
        if part["is_whole"]:
            return part
        for name in _COUNT_COLUMNS:
            counts[name] += part[name]
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return (
        part | counts | {name: digest.hexdigest() for name, digest in digests.items()}
    )
