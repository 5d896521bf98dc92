"""Connected components against union-find, and the folder rules of intermediate tables."""

import random

import pytest

from haveli.operators.components import connected_components
from haveli.operators.duplicates import duplicate_property_groups
from haveli.sources.scratch import require_shared


def _union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {(x, root(x)) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(-40, 90), rng.randrange(-40, 90)) for _ in range(60)]
    links += links[:5] + [(500 + i, 700 - i) for i in range(30)] + [(999, i) for i in range(200, 260)]
    rows = [*links, (None, 3), (4, None), (77777, 77777)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert len(found) == len(linked)
    assert {tuple(r) for r in found} == {(x, c) for x, c in _union_find(links) if x in linked}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chain_of_properties_settles_in_few_rounds(spark):
    """Ids rise along the chain but for the smallest, which lies at its far end."""
    ids = [*range(100, 320), 1]
    rows = [(p, 1, None, f"link{i + d}") for i, p in enumerate(ids) for d in (0, 1)]
    listings = spark.createDataFrame(rows, "property_id long, locality_id long, property_name string, project_url string")
    groups = duplicate_property_groups(listings, max_rounds=15).collect()
    assert {tuple(r) for r in groups} == {(p, 1, len(ids)) for p in ids}


def test_local_folder_is_refused_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        require_shared("yarn", "file:/tmp/warehouse", "hdfs")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        require_shared("spark://host:7077", "/tmp/warehouse", "file")
    require_shared("yarn", "/user/warehouse", "hdfs")
    require_shared("yarn", "s3a://bucket/warehouse", "file")
    require_shared("local[4]", "file:/tmp/warehouse", "file")
