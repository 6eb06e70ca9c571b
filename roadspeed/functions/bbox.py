"""Bounding boxes given as two corners ``'lat,lon;lat,lon'``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """An axis-aligned box; bounds are inclusive."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    @classmethod
    def parse(cls, text: str) -> "Box":
        """Parse two corners in either order, e.g. ``'51.05,6.90;50.95,7.10'``."""
        try:
            a, b = (corner.split(",") for corner in text.strip().split(";"))
            lat1, lon1, lat2, lon2 = float(a[0]), float(a[1]), float(b[0]), float(b[1])
        except (ValueError, IndexError) as err:
            raise ValueError(f"box must be 'lat,lon;lat,lon', got {text!r}") from err
        return cls(min(lat1, lat2), max(lat1, lat2), min(lon1, lon2), max(lon1, lon2))

    def contains(self, lat="lat", lon="lon") -> Column:
        """Predicate: the point lies inside the box, edges included."""
        lat = F.col(lat) if isinstance(lat, str) else lat
        lon = F.col(lon) if isinstance(lon, str) else lon
        return (lat.between(self.lat_min, self.lat_max)
                & lon.between(self.lon_min, self.lon_max))
