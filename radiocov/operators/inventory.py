"""Views of the cell inventory, in which cells may be missing, incomplete or duplicated.

The inventory stores the county in the ``country`` column. County names are not unique, so a county
is identified by ``COUNTY_KEY``, the composite key of city and county name.
"""

from pyspark.sql import DataFrame

from radiocov.functions.sql import named_exprs

COUNTY_KEY = ("city", "country")


def _select_non_null(inventory: DataFrame, *columns: str) -> DataFrame:
    required = ("eci", *columns)
    return inventory.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required)
    ).select(*required)


def _select_min_per_cell(inventory: DataFrame, *columns: str) -> DataFrame:
    return (
        _select_non_null(inventory, *columns)
        .groupBy("eci")
        .agg(*named_exprs(smallest=f"min(struct({', '.join(columns)}))"))
        .select("eci", "smallest.*")
    )


def get_cell_counties(inventory: DataFrame) -> DataFrame:
    """Return the distinct (cell, county) pairs."""
    return _select_non_null(inventory, *COUNTY_KEY).distinct()


def get_cell_cities(inventory: DataFrame) -> DataFrame:
    """Return the distinct (cell, city) pairs."""
    return _select_non_null(inventory, "city").distinct()


def get_primary_counties(inventory: DataFrame) -> DataFrame:
    """Return exactly one county per cell, so county totals roll up to city and network totals."""
    return _select_min_per_cell(inventory, *COUNTY_KEY)


def get_cell_channels(inventory: DataFrame) -> DataFrame:
    """Return exactly one carrier (``earfcn``) and ``pci`` per cell."""
    return _select_min_per_cell(inventory, "earfcn", "pci")


def county_cell_counts(inventory: DataFrame) -> DataFrame:
    """Count the inventory rows per county, including cells that do not report."""
    return inventory.groupBy(*COUNTY_KEY).agg(
        *named_exprs(sum_base_cell_cmcc="count(*)")
    )


def deduplicate_with_counts(inventory: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate by cell, county and ``attributes``, adding the row count as ``listings``.

    Weighting by ``listings`` gives the same totals as a plain join, without the join fan-out for
    heavily duplicated cells.
    """
    return inventory.groupBy("eci", *COUNTY_KEY, *attributes).agg(
        *named_exprs(listings="count(*)")
    )
