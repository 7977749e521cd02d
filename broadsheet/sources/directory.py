"""The publisher-to-region dimension, taken from saved directory pages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.columns import trim_space

# Directory spellings of two titles and the spelling used in the article files.
PUBLISHER_RENAMES = {
    "Bay of Tarn Times": "Bay Of Tarn Times",
    "Free Lance Weekly": "Ashvale Free Lance",
}

# The five character entities the directory pages use, decoded with &amp; last.
_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def _cell_text(cell):
    text = F.regexp_replace(cell, r"<[^>]*>", "")
    for entity, char in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return trim_space(text)


def html_table_rows(pages: DataFrame, css_class: str = "table datatable") -> DataFrame:
    """One row per ``tr`` of each page's first table of the given class.

    ``cells`` holds the trimmed, non-empty texts of its ``td`` cells; rows left
    without cells are dropped.  Returns ``(page_id, row, cells)``.
    """
    table = F.regexp_extract(
        "html",
        rf"(?is)<table\b[^>]*\bclass\s*=\s*[\"'](?-i:{re.escape(css_class)})[\"'][^>]*>(.*?)</table>",
        1,
    )
    rows = F.regexp_extract_all(table, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr>"), 1)
    exploded = pages.select("page_id", F.posexplode(rows).alias("row", "tr"))
    cells = F.filter(
        F.transform(
            F.regexp_extract_all("tr", F.lit(r"(?is)<td\b[^>]*>(.*?)</td>"), 1),
            _cell_text,
        ),
        lambda c: c != "",
    )
    return exploded.select("page_id", "row", cells.alias("cells")).filter(
        F.size("cells") > 0
    )


def recode(c, mapping: dict[str, str]):
    """Exact-match renaming of values; others are kept."""
    if not mapping:
        return F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_element_at(m, col), col)


def publisher_regions(
    pages: DataFrame,
    url_suffix: str = "newspapers/all#region",
    renames: dict[str, str] = PUBLISHER_RENAMES,
) -> DataFrame:
    """``(publisher, region, start, end)`` from the directory page's table.

    Only rows with exactly four cells count.  The dimension is as large as
    one saved page, so joins may broadcast it.
    """
    page = pages.filter(F.col("url").endswith(url_suffix))
    rows = html_table_rows(page).filter(F.size("cells") == 4)
    return rows.select(
        recode(F.get(F.col("cells"), 0), renames).alias("publisher"),
        F.get(F.col("cells"), 1).alias("region"),
        F.get(F.col("cells"), 2).alias("start"),
        F.get(F.col("cells"), 3).alias("end"),
    )
