"""Keyset paging: seek strictly past a cursor and take one page.

A page is found with a seek filter plus `orderBy(...).limit(size + 1)`,
which Spark runs as a per-partition top-k (`TakeOrderedAndProject`), so no
task ever sorts more than `size + 1` rows per partition. The extra row only
tells whether another page exists. Pages are at most 200 rows, so the
assembled page is a small, bounded result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_SIZE, MAX_SIZE, DEFAULT_SIZE = 1, 200, 20
MIN_YEAR, MAX_YEAR = 1900, 2100


def check_size(size: int) -> None:
    """Fail for a page size outside 1 to 200."""
    if not isinstance(size, int) or not MIN_SIZE <= size <= MAX_SIZE:
        raise ValueError(f"page size must be between {MIN_SIZE} and {MAX_SIZE}, got {size!r}")


def check_year(year: int | None) -> None:
    """Fail for a year outside 1900 to 2100 (None means all years)."""
    if year is not None and (not isinstance(year, int) or not MIN_YEAR <= year <= MAX_YEAR):
        raise ValueError(f"year must be between {MIN_YEAR} and {MAX_YEAR}, got {year!r}")


@dataclass(frozen=True)
class SortKey:
    column: str
    descending: bool = False

    def order(self) -> Column:
        return F.col(self.column).desc() if self.descending else F.col(self.column).asc()

    def beyond(self, value) -> Column:
        c = F.col(self.column)
        return c < F.lit(value) if self.descending else c > F.lit(value)


def seek_past(keys: Sequence[SortKey], after: Sequence | None) -> Column | None:
    """Rows strictly after `after` in the lexicographic order of `keys`."""
    if after is None:
        return None
    cond = None
    equal_prefix = None
    for key, value in zip(keys, after, strict=True):
        term = key.beyond(value) if equal_prefix is None else equal_prefix & key.beyond(value)
        cond = term if cond is None else cond | term
        eq = F.col(key.column) == F.lit(value)
        equal_prefix = eq if equal_prefix is None else equal_prefix & eq
    return cond


@dataclass(frozen=True)
class Page:
    rows: list[Row]
    has_next: bool
    cursor: tuple | None


def page_rows(ranking: DataFrame, keys: Sequence[SortKey], after: Sequence | None,
              size: int, details: DataFrame | None = None) -> DataFrame:
    """The `size` rows after `after` (or the first ones), and one more if there is one.

    `details` adds columns to the rows of the page alone. It has one row for each value of the last
    sort key, by which it is joined.
    """
    cond = seek_past(keys, after)
    df = ranking if cond is None else ranking.filter(cond)
    order = [k.order() for k in keys]
    top = df.orderBy(*order).limit(size + 1)
    if details is not None:
        top = details.join(F.broadcast(top), keys[-1].column).orderBy(*order)
    return top


def fetch_page(ranking: DataFrame, keys: Sequence[SortKey], after: Sequence | None,
               size: int, details: DataFrame | None = None) -> Page:
    """The page after `after` (or the first page): rows, has_next and next cursor."""
    check_size(size)
    fetched = page_rows(ranking, keys, after, size, details).collect()
    rows = fetched[:size]
    has_next = len(fetched) > size
    cursor = tuple(rows[-1][k.column] for k in keys) if has_next else None
    return Page(rows, has_next, cursor)


def page_frame(spark: SparkSession, page: Page, item_fields: Sequence[T.StructField],
               cursor_fields: Sequence[T.StructField], total: int) -> DataFrame:
    """One row per page item with position, the total, has_next and the cursor.

    An empty page is one row with null position, items and cursor.
    """
    schema = T.StructType(
        [T.StructField("position", T.IntegerType(), True), *item_fields,
         T.StructField("total_albums", T.LongType(), True),
         T.StructField("has_next", T.BooleanType(), True), *cursor_fields]
    )
    cursor = list(page.cursor) if page.cursor is not None else [None] * len(cursor_fields)
    names = [f.name for f in item_fields]
    if page.rows:
        data = [
            (i, *[r[n] for n in names], total, page.has_next, *cursor)
            for i, r in enumerate(page.rows, start=1)
        ]
    else:
        data = [(None, *[None] * len(names), total, False, *[None] * len(cursor_fields))]
    return spark.createDataFrame(data, schema)
