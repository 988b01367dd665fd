"""Write vector features in a format that GIS tools can open directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from canopygrid.schemas import GRID_SRID
from canopygrid.store import Store


def publish_vector(store: Store, table_name: str, features: DataFrame) -> DataFrame:
    """Publish features with a ``wkt`` column as CSV, and return them as read from the store.

    GIS tools recognise ``wkt`` as the geometry column. The files also get an ``srid`` column that
    identifies the coordinate reference system.
    """
    store.put(
        table_name, features.withColumn("srid", lit(GRID_SRID)), file_format="csv"
    )
    store.commit(srid=GRID_SRID)
    return store.read(table_name).drop("srid")
