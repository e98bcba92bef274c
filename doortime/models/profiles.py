"""Nearest-neighbour search and clustering of hospitals by ED, psychiatric and transfer times."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.measures import PROFILE_MEASURES
from doortime.operators.kmeans import with_clusters
from doortime.operators.neighbours import nearest_neighbours
from doortime.sources.workspace import materialize

PEER_COUNT = 5
PROFILE_COUNT = 4

_TIME_COLUMNS = [measure.column for measure in PROFILE_MEASURES]


def find_similar_facilities(mart: DataFrame, num_peers: int = PEER_COUNT) -> DataFrame:
    """Return each hospital's nearest neighbours nationwide, by distance in minutes."""
    return nearest_neighbours(
        _materialize_profiles(mart), "facility_id", _TIME_COLUMNS, num_peers
    )


def cluster_profiles(mart: DataFrame, num_clusters: int = PROFILE_COUNT) -> DataFrame:
    """Return each hospital's three times and ``cluster_no``, where 0 is the fastest cluster."""
    return with_clusters(
        _materialize_profiles(mart), _TIME_COLUMNS, num_clusters, "cluster_no"
    )


def _materialize_profiles(mart: DataFrame) -> DataFrame:
    """Materialize the hospitals with all three times, since both algorithms make several passes."""
    is_complete = sum(F.abs(name) for name in _TIME_COLUMNS) < math.inf
    return materialize(
        mart.select("facility_id", *_TIME_COLUMNS).filter(is_complete), "profiles"
    )
