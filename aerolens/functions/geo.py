"""Search boxes around a point, in degrees."""

from pyspark.sql import Column, functions as F

# Half the side of a capital's search box, in degrees, and the decimals kept.
BOX_HALF_SIDE = 0.2
BOX_PLACES = 4


def bounding_box(lat: Column, lon: Column, half_side: float = BOX_HALF_SIDE) -> Column:
    """Struct ``(min_lon, min_lat, max_lon, max_lat)`` around a point.

    Each edge is rounded to four places, halves away from zero, with no wrap
    or clamp at the antimeridian or the poles.
    """
    return F.struct(
        F.round(lon - half_side, BOX_PLACES).alias("min_lon"),
        F.round(lat - half_side, BOX_PLACES).alias("min_lat"),
        F.round(lon + half_side, BOX_PLACES).alias("max_lon"),
        F.round(lat + half_side, BOX_PLACES).alias("max_lat"),
    )


def _short_decimal(c: Column) -> Column:
    fixed = c.cast(f"decimal(12,{BOX_PLACES})").cast("string")
    return F.regexp_replace(fixed, r"\.?0+$", "")


def box_text(box: Column) -> Column:
    """The box as the API's comma-joined text, e.g. ``'179.7,9.8,180.1,10.2'``."""
    return F.concat_ws(",", *[_short_decimal(box[f]) for f in
                              ("min_lon", "min_lat", "max_lon", "max_lat")])
