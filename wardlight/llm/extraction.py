"""Extract the main text of web pages using a conditional random field over their blocks."""

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from wardlight.llm.arrays import chunks
from wardlight.llm.crf import BlockCrf
from wardlight.llm.html_blocks import extract_blocks
from wardlight.llm.sampling import bounded_sample

BLOCK_SEPARATOR = "\n\n"

_LABELLED_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "features": pa.list_(pa.string()),
            "is_sibling": pa.bool_(),
            "is_main": pa.bool_(),
        }
    )
)


def train_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> BlockCrf:
    """Train on rows of `html` and ground-truth `main_text`, with blocks separated by blank lines.

    At most `max_pages` pages are sampled by hash. They are parsed on the executors, and only their
    features are collected to the driver. A page with a null `html` or `main_text` is treated as
    unlabelled; an empty `main_text` means the page has no article. Raises `ValueError` if there are
    no labelled blocks.
    """

    @arrow_udf(
        "array<struct<features: array<string>, is_sibling: boolean, is_main: boolean>>"
    )
    def label_blocks(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_label_blocks, pages.to_pylist(), main_texts.to_pylist()),
            _LABELLED_BLOCKS_TYPE,
        )

    sample_df = bounded_sample(
        labelled_df.select("html", "main_text").dropna(), max_pages
    )
    partitioned_df = sample_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism
    )
    blocks = label_blocks("html", "main_text").alias("blocks")
    parsed_df = partitioned_df.select(xxhash64("*").alias("order"), blocks)
    pages = parsed_df.toArrow().sort_by("order")["blocks"].combine_chunks()
    if not len(pages.flatten()):
        raise ValueError("No labelled page has any text to learn from")
    return BlockCrf.fit(pages)


def main_text(html: Column | str, model: BlockCrf) -> Column:
    """Return the blocks of a page that the model classifies as main text, joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    The result is empty for a null page or one without an article. Malformed markup is parsed on a
    best-effort basis, and pages are never truncated. Rows are processed independently, so there is
    no shuffle.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in chunks(batch):
                pages = [extract_blocks(page) for page in batch[rows].to_pylist()]
                articles = map(compress, pages, model.decode(pages))
                yield pa.array(
                    BLOCK_SEPARATOR.join(b.text for b in blocks) for blocks in articles
                )

    # Mark as nondeterministic, or Spark may re-parse the page for each use of its text.
    return extract.asNondeterministic()(html)


def _label_blocks(html: str, text: str) -> list[tuple[list[str], bool, bool]]:
    main_texts = set(text.split(BLOCK_SEPARATOR))
    return [
        (block.features, block.is_sibling, block.text in main_texts)
        for block in extract_blocks(html)
    ]
