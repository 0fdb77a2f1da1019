"""Extract the main text of web pages using per-host wrapper induction.

Each host's pages are hash-partitioned into cohorts of bounded size, and each cohort learns its own
site template. Every page therefore contributes to a template and is parsed and shuffled only once,
and large hosts are spread across many tasks.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from lakeprep.llm.batches import arrow_schema, iter_rows
from lakeprep.llm.dom import parse_html
from lakeprep.llm.expressions import text_or_empty
from lakeprep.llm.wrapper import SiteTemplate
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.storage import stage

_MAX_BATCH_BYTES = 8 * 2**20
_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each page's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines; ``<br>`` ends a block. A cohort has about ``cohort_pages`` pages, or fewer if the
    pages are large.

    Each input row produces one output row, regardless of ``page_id``. Null or empty HTML produces
    an empty string. Duplicate pages count once, so their article is not mistaken for template text.
    A page without a host is processed on its own. Other columns are ignored, and empty input
    returns no rows.
    """
    host = coalesce(extract_host("url"), lit("")).alias("host")
    host_pages = pages.select(
        "page_id", "url", text_or_empty("html").alias("html"), host
    )
    schema_ddl = f"page_id {host_pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    schema = arrow_schema(schema_ddl)

    def iter_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (hostname, _), group in groupby(
            iter_rows(batches, "html"), itemgetter("host", "cohort")
        ):
            for cohort in batched(group, 2 * cohort_pages if hostname else 1):
                trees = [parse_html(page.pop("html")) for page in cohort]
                texts = map(SiteTemplate(trees).extract, trees)
                yield from (
                    page | {"text": text}
                    for page, text in zip(cohort, texts, strict=True)
                )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in batched(iter_articles(batches), 128)
        )

    cohorts_needed = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / _MAX_BATCH_BYTES
    )
    cohort_counts = host_pages.groupBy("host").agg(
        ceil(cohorts_needed).alias("n_cohorts")
    )
    large_hosts = stage(cohort_counts.filter(col("n_cohorts") > 1), "large_hosts")
    cohorts = host_pages.join(broadcast_if_small(large_hosts), "host", "left").select(
        *host_pages.columns,
        pmod(xxhash64("page_id", "url"), col("n_cohorts")).alias("cohort"),
    )
    partitioned_pages = cohorts.repartition("host", "cohort")
    sorted_pages = partitioned_pages.sortWithinPartitions(
        "host", "cohort", "page_id", "url", "html"
    )
    return sorted_pages.mapInArrow(extract_partition, schema_ddl)
