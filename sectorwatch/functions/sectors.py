"""Column expressions that derive network attributes from cell and node names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring

from sectorwatch.config import SECTOR_SUFFIXES
from sectorwatch.functions.constants import map_lookup


def get_cell_suffix(cell: Column) -> Column:
    """Return the last character of a cell name, which encodes the direction the cell faces."""
    return substring(cell, -1, 1)


def get_cell_sector(
    cell: Column, suffixes_by_sector: Mapping[str, str] = SECTOR_SUFFIXES
) -> Column:
    """Return a cell's physical sector, or null if its suffix is unmapped. The lookup is case-sensitive."""
    sector_by_suffix = {
        suffix: sector
        for sector, suffixes in suffixes_by_sector.items()
        for suffix in suffixes
    }
    return map_lookup(get_cell_suffix(cell), sector_by_suffix)


def sector_key(node: Column, sector: Column) -> Column:
    """Concatenate node and sector into a key that identifies a sector within its technology.

    Null parts are replaced with ``nan``, so the key is never null and a node's cells with
    unmapped suffixes are grouped into one pseudo-sector.
    """
    null_placeholder = lit("nan")
    return concat(coalesce(node, null_placeholder), coalesce(sector, null_placeholder))


def is_partner_site(node: Column) -> Column:
    """Return whether another operator runs the node, as indicated by a suffix like ``_KX``. Never null."""
    return coalesce(node.rlike(r"(?s)_..\z"), lit(False))
