"""Point-in-polygon joins implemented as equi-joins on grid cells.

Uses ray casting: a point is inside a shape if an eastward ray from it crosses an odd number of the
shape's edges. Each edge is indexed by the cells from which such a ray can reach it, points are joined
to the edges of their cell, and the crossings are counted. More detailed shapes use wider, shorter
cells, so each point is tested against few edges, even for a coastline with a million of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.geometry import edges
from wattlake.operators.reshape import explode_distributed
from wattlake.session import materialize

# Cell width and height in degrees, from the coarsest level of detail to the finest.
CELL_WIDTHS = [1.0, 4.0, 16.0, 64.0]
CELL_HEIGHTS = [1.0, 1 / 16, 1 / 256, 1 / 4096]
EDGES_PER_ROW_OF_CELLS = 128


def _cell(coordinate: Column, cell_sizes: list[float]) -> Column:
    return F.floor(coordinate / F.get(F.lit(cell_sizes), "_level"))


def _level_of_detail() -> Column:
    """Return the coarsest level at which a shape's average number of ``_edges`` per grid row is low."""
    height = F.array_max("_edges.y1") - F.array_min("_edges.y1")
    n_rows_needed = F.size("_edges") / EDGES_PER_ROW_OF_CELLS
    return sum(
        (n_rows_needed > 1 + height / cell_height).cast("int")
        for cell_height in CELL_HEIGHTS[:-1]
    )


def _edges_by_cell(shapes_df: DataFrame) -> DataFrame:
    """Return one row per edge and cell of the shape's bounding box from which a ray can hit that edge."""
    outlines_df = shapes_df.withColumn("_edges", edges("geometry")).drop("geometry")
    with_level_df = outlines_df.withColumns(
        {"_west": F.array_min("_edges.x1"), "_level": _level_of_detail()}
    )
    edges_df = explode_distributed(
        with_level_df, "_edges", key="shape_id", into=("_number", "_edge")
    )
    x1, y1, x2, y2 = (F.col(f"_edge.{name}") for name in ("x1", "y1", "x2", "y2"))
    x_cells = F.sequence(
        _cell(F.col("_west"), CELL_WIDTHS), _cell(F.greatest(x1, x2), CELL_WIDTHS)
    )
    y_cells = F.sequence(
        _cell(F.least(y1, y2), CELL_HEIGHTS), _cell(F.greatest(y1, y2), CELL_HEIGHTS)
    )
    return (
        edges_df.withColumn("_row", F.explode(y_cells))
        .withColumn("_column", F.explode(x_cells))
        .drop("_west", "_number")
    )


def _ray_tests(points_df: DataFrame, shapes_df: DataFrame, join_type: str) -> DataFrame:
    """Return one row per point and shape that its ray intersects, with an ``_inside`` flag."""
    x, y = F.col("longitude"), F.col("latitude")
    point_levels_df = points_df.withColumn(
        "_level", F.explode(F.lit(list(range(len(CELL_HEIGHTS)))))
    )
    point_cells_df = point_levels_df.withColumns(
        {"_row": _cell(y, CELL_HEIGHTS), "_column": _cell(x, CELL_WIDTHS)}
    )

    x1, y1, x2, y2 = (F.col(f"_edge.{name}") for name in ("x1", "y1", "x2", "y2"))
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    in_bbox = x.between(F.least(x1, x2), F.greatest(x1, x2)) & y.between(
        F.least(y1, y2), F.greatest(y1, y2)
    )
    on_edge = in_bbox & (cross_product == 0)
    crosses_edge = ((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1))

    # Materialize the edges so that they are broadcast only if their actual size allows it.
    edge_cells_df = materialize(_edges_by_cell(shapes_df))
    same_cell = [
        point_cells_df[name] == edge_cells_df[name]
        for name in ("_level", "_row", "_column")
    ]
    joined_df = point_cells_df.join(
        edge_cells_df, [*same_cell, crosses_edge | on_edge], join_type
    )
    is_inside = (F.count_if(crosses_edge) % 2 == 1) & ~F.bool_or(on_edge)
    return joined_df.groupBy(
        *points_df.columns, *shapes_df.drop("geometry").columns
    ).agg(is_inside.alias("_inside"))


def join_shapes(points_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Join each point to every shape that strictly contains it, excluding boundaries and holes.

    ``points_df`` must have distinct rows with ``longitude`` and ``latitude`` columns. ``shapes_df``
    must have a unique ``shape_id`` and a ``geometry``; any other columns are included in the result.
    """
    return _ray_tests(points_df, shapes_df, "inner").filter("_inside").drop("_inside")


def with_first_shape(
    points_df: DataFrame,
    shapes_df: DataFrame,
    label_col: str,
    order_by: Sequence[str],
    default: str,
) -> DataFrame:
    """Add ``label_col`` from the first shape containing each point, or ``default`` if there is none.

    Points must be distinct. ``order_by`` ranks the shapes and must end with ``shape_id``.
    """
    ray_tests_df = _ray_tests(
        points_df, shapes_df.select(label_col, *order_by, "geometry"), "left"
    )
    first_label = F.min(F.when(F.col("_inside"), F.struct(*order_by, label_col)))[
        label_col
    ]
    return ray_tests_df.groupBy(*points_df.columns).agg(
        F.coalesce(first_label, F.lit(default)).alias(label_col)
    )
