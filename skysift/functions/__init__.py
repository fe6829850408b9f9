"""Column builders: every function returns a pyspark Column and runs JVM-side."""

from skysift.functions.binning import bin_edges, bin_index, edge_value, part_index
from skysift.functions.boundaries import boundary_gr_rw1, boundary_rw1_w1, boundary_zw1_rz
from skysift.functions.photometry import (
    FLUX_COLUMNS,
    MAG_COLUMNS,
    ab_magnitude,
    colour,
    flux_to_mag,
    mag_name,
    with_magnitudes,
)
from skysift.functions.selection import (
    LRG_COLUMNS,
    all_of,
    apply_lrg_cuts,
    finite,
    is_north,
    is_south,
    lrg_cuts,
    lrg_mask,
    region,
)

__all__ = [
    "FLUX_COLUMNS", "MAG_COLUMNS", "LRG_COLUMNS", "ab_magnitude", "all_of", "apply_lrg_cuts",
    "bin_edges", "bin_index", "boundary_gr_rw1", "boundary_rw1_w1", "boundary_zw1_rz",
    "colour", "edge_value", "finite", "flux_to_mag", "is_north", "is_south", "lrg_cuts",
    "lrg_mask", "mag_name", "part_index", "region", "with_magnitudes",
]
