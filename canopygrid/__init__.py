"""Build vegetation height rasters from LiDAR and combine them with satellite scenes on Spark."""

from canopygrid.scratch import release_scratch
from canopygrid.session import build_session
from canopygrid.store import Store

__all__ = ["Store", "build_session", "release_scratch"]
