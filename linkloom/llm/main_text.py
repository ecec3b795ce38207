"""Extract the main text of web pages with a conditional random field over their leaf blocks.

A *labelled page* is a row with `html` and `labels`, where `labels` flags each block from
`parse_page` as main text or not. Label pages by hand, or run `label_pages` on raw pages.
"""

from collections.abc import Iterator
from itertools import compress
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.errors import MalformedInputError
from linkloom.llm.block_features import NUM_TRANSITION_TYPES, PageOutline
from linkloom.llm.columns import text_or_empty
from linkloom.llm.crf import ChainModel, fit_chain_model
from linkloom.llm.html_blocks import parse_page
from linkloom.llm.layouts import generate_synthetic_page
from linkloom.llm.training import bounded_sample
from linkloom.sources.scratch import store

# Long pages are split into chains of this many blocks to bound the size of the training sample.
_BLOCKS_PER_CHAIN = 64

_LABELLED_SCHEMA = pa.schema({"html": pa.string(), "labels": pa.list_(pa.bool_())})
_CHAINS_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "steps": pa.list_(pa.int32()),
        "labels": pa.list_(pa.bool_()),
    }
)


def label_pages(
    pages: DataFrame, max_pages: int = 400, num_layouts: int = 1_600
) -> DataFrame:
    """Generate labelled pages from a sample of at most `max_pages` raw pages.

    Pages whose markup unambiguously identifies the article are labelled from that markup. About
    `num_layouts` synthetic pages are added by rendering the sampled prose in other layouts.
    """
    non_empty = pages.select("page_id", "html").where(length("html") > 0)
    seeded = non_empty.select("html", xxhash64("page_id", "html").alias("seed"))
    sample = store(bounded_sample(seeded, "seed", max_pages))
    layouts_per_page = -(-num_layouts // max(sample.row_count, 1))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, seed in zip(batch["html"], batch["seed"]):
                variants = _generate_labelled_variants(
                    html.as_py(), layouts_per_page, Random(seed.as_py())
                )
                rows = [
                    {"html": markup, "labels": labels} for markup, labels in variants
                ]
                yield pa.RecordBatch.from_pylist(rows, _LABELLED_SCHEMA)

    num_partitions = min(
        pages.sparkSession.sparkContext.defaultParallelism, max(sample.row_count, 1)
    )
    return sample.rows.repartition(num_partitions).mapInArrow(
        label_batches, from_arrow_schema(_LABELLED_SCHEMA)
    )


def train_extractor(labelled_pages: DataFrame, max_chains: int = 2_500) -> ChainModel:
    """Fit the model on at most `max_chains` chains of blocks from labelled pages.

    Pages with null labels are skipped. If no labelled pages remain, the model extracts nothing.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["html"], batch["labels"])
            chains = [
                c
                for html, labels in rows
                for c in _chains(html.as_py(), labels.as_py())
            ]
            yield pa.RecordBatch.from_pylist(chains, _CHAINS_SCHEMA)

    valid_pages = labelled_pages.select("html", "labels").dropna()
    chains = valid_pages.mapInArrow(featurize, from_arrow_schema(_CHAINS_SCHEMA))
    sample = chains.withColumn("draw", xxhash64("*")).orderBy("draw").limit(max_chains)
    return fit_chain_model(sample.toArrow(), NUM_TRANSITION_TYPES)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add or replace `text` with the main blocks of the full `html`, in order, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space. All
    rows, including duplicates, and other columns are preserved. A null page, or one without main
    text, yields an empty string. Malformed markup is parsed on a best-effort basis.
    """

    def extract_page_text(html: str) -> str:
        page = parse_page(html)
        outline = PageOutline(page)
        labels = model.decode(outline.features(), outline.steps())
        return "\n".join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )

    @arrow_udf("STRING")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py()) for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract(text_or_empty("html")))


def _generate_labelled_variants(
    html: str, num_layouts: int, rng: Random
) -> Iterator[tuple[str, list[bool]]]:
    page = parse_page(html)
    if labels := PageOutline(page).marked_labels():
        yield html, labels
    is_prose = labels or [block.link_share < 0.5 for block in page.blocks]
    if prose := [block.text for block in compress(page.blocks, is_prose)]:
        yield from (generate_synthetic_page(prose, rng) for _ in range(num_layouts))


def _chains(html: str, labels: list[bool]) -> Iterator[dict]:
    outline = PageOutline(parse_page(html))
    columns = {
        "features": outline.features(),
        "steps": outline.steps(),
        "labels": labels,
    }
    if len(labels) != len(columns["steps"]) or None in labels:
        raise MalformedInputError(
            "a labelled page needs one label for each of its blocks"
        )
    for start in range(0, len(labels), _BLOCKS_PER_CHAIN):
        yield {
            name: values[start : start + _BLOCKS_PER_CHAIN]
            for name, values in columns.items()
        }
