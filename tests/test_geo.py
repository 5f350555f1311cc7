"""Tests for geospatial jobs that cannot be expressed in SQL, and for spatial boundary handling in the rest."""

import math
from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest

from registry_mart import limits, portable_sql
from registry_mart.geo import queries
from registry_mart.geo.centres import find_demand_centres
from registry_mart.geo.proximity import compute_city_catchments
from registry_mart.geo.regions import hotspot_regions, find_postal_market_areas
from registry_mart.session import overridden
from registry_mart.sources.tables import read_registrations
from registry_mart.workspace import shared_folder
from tests.support.brute_force import read_geolocated_registrations
from tests.support.results import assert_tables_equal, rows, run_sql
from tests.support.runs import get_data_file_mtimes, with_read_counter
from tests.support.tables import make_dataframe, make_registration, write_raw_tables


def test_site_selection_matches_brute_force_greedy_coverage(spark, data_dir):
    cell_counts = Counter(
        (math.floor(row["lon"] * 10), math.floor(row["lat"] * 10))
        for row in read_geolocated_registrations(data_dir)
    )
    coverage = {
        (x, y): list(product((x - 1, x, x + 1), (y - 1, y, y + 1)))
        for x, y in sorted(cell_counts)
    }
    uncovered, expected = cell_counts.copy(), []
    while uncovered and len(expected) < 20:
        best_site = max(
            coverage, key=lambda site: sum(uncovered[cell] for cell in coverage[site])
        )
        gain = sum(uncovered.pop(cell, 0) for cell in coverage[best_site])
        expected.append(
            (
                len(expected) + 1,
                *best_site,
                gain,
                (cell_counts.total() - uncovered.total()) / cell_counts.total(),
            )
        )
    assert rows(queries.coverage_site_selection(spark, data_dir)) == expected


def test_each_demand_centre_is_its_cluster_centroid(spark, data_dir):
    locations = defaultdict(list)
    centres = defaultdict(list)
    for row in read_geolocated_registrations(data_dir):
        if row["state"]:
            locations[row["state"]].append((float(row["lon"]), float(row["lat"])))
    for row in sorted(queries.demand_centres(spark, data_dir).collect()):
        centres[row.state].append(row)

    assert centres.keys() == locations.keys()
    for state, state_centres in centres.items():
        centroids = [(row.centre_lon, row.centre_lat) for row in state_centres]
        points = np.array(locations[state])
        assert [row.centre_no for row in state_centres] == list(
            range(1, min(5, len(set(locations[state]))) + 1)
        )
        assert centroids == sorted(set(centroids))
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster, row in enumerate(state_centres):
            assert row.registrations == (assignments == cluster).sum()
            assert (
                math.dist(
                    centroids[cluster], points[assignments == cluster].mean(axis=0)
                )
                <= 0.01
            )


def test_demand_centres_are_independent_of_partitioning(spark, odd_dir):
    registrations = read_registrations(spark, odd_dir)
    assert rows(find_demand_centres(registrations.repartition(5))) == rows(
        find_demand_centres(registrations)
    )


def test_points_one_metre_apart_get_separate_centres(spark):
    points = [
        make_registration(vehicle_location=f"POINT (1.0000{digit} 2)")
        for digit in (1, 1, 2, 3)
    ]
    assert rows(
        find_demand_centres(make_dataframe(spark, points)), "centre_no", "registrations"
    ) == [(1, 2), (2, 1), (3, 1)]


def test_hotspot_regions_merge_across_tile_boundaries(spark, odd_dir):
    regions = hotspot_regions(read_registrations(spark, odd_dir), tile_cells=2)
    assert_tables_equal(
        regions.toArrow(),
        run_sql(portable_sql.load_statement("hotspot_regions"), odd_dir),
    )


def test_catchments_span_antimeridian_and_pole(spark):
    locations = {
        "East": "179.99 0",
        "West": "-179.99 0",
        "Near": "0 89.99",
        "Yonder": "180 89.99",
        "Alone": "179.8 0",
    }
    points = make_dataframe(
        spark,
        [
            make_registration(city=city, vehicle_location=f"POINT ({coords})")
            for city, coords in locations.items()
        ],
    )
    assert dict(rows(compute_city_catchments(points), "city", "nearby")) == {
        **dict.fromkeys(locations, 2),
        "Alone": 1,
    }


def test_postal_codes_link_cities_transitively_within_a_state(spark):
    connected = [
        make_registration(city=f"C{n:02}", postal_code=f"{n + offset:05}")
        for n in range(40)
        for offset in (0, 1)
    ]
    isolated = [
        make_registration(city="C00", postal_code="00001", state="BB"),
        make_registration(city="Cut", postal_code="0001"),
    ]
    areas = rows(
        find_postal_market_areas(make_dataframe(spark, connected + isolated)),
        "state",
        "area_city",
        "area_cities",
    )
    assert set(areas) == {("AA", "C00", 40), ("BB", "C00", 1), ("AA", "Cut", 1)}


def test_place_imputation_is_exact_for_dense_points_across_antimeridian(
    spark, tmp_path
):
    rng = Random(0)

    def generate_registration() -> dict:
        stddev = rng.choice([0.0002, 0.0002, 0.003, 0.08])
        lon = rng.gauss(0, stddev) % 360 - 180
        lat = rng.gauss(50, stddev)
        place = {
            name: rng.choice(["A"] * 12 + ["B", "B", None])
            for name in ("state", "county", "city")
        }
        return make_registration(
            vehicle_location=f"POINT ({lon:.5f} {lat:.5f})", **place
        )

    data_dir = write_raw_tables(
        tmp_path, registrations=[generate_registration() for _ in range(3000)]
    )
    expected = run_sql(portable_sql.load_statement("place_from_location"), data_dir)
    assert_tables_equal(
        queries.place_from_location(spark, data_dir).toArrow(), expected
    )


def test_place_imputation_is_exact_with_split_cubes_ties_and_duplicates(
    spark, tmp_path
):
    rng = Random(1)

    def generate_registration() -> dict:
        stddev = rng.choice([0, 0.0002, 0.003, 0.08])
        lon = rng.gauss(10, stddev)
        lat = rng.gauss(0, stddev)
        place = {
            name: rng.choice(["A", "A", "B", "B", None])
            for name in ("state", "county", "city")
        }
        return make_registration(
            vehicle_location=f"POINT ({lon:.4f} {lat:.4f})", **place
        )

    registrations = [generate_registration() for _ in range(1200)]
    data_dir = write_raw_tables(
        tmp_path, registrations=registrations + registrations[::3]
    )
    with overridden(spark, {limits.CUBE_POINTS.setting: "64"}):
        actual = queries.place_from_location(spark, data_dir).toArrow()
    assert_tables_equal(
        actual, run_sql(portable_sql.load_statement("place_from_location"), data_dir)
    )


@pytest.fixture
def scratch(spark, tmp_path, monkeypatch):
    """Redirect all of a test's intermediate data and checkpoints to an isolated directory."""
    original_dir = shared_folder(spark)
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "registry_mart.workspace.shared_folder", lambda session: str(scratch_dir)
    )
    spark.sparkContext.setCheckpointDir(str(scratch_dir))
    yield scratch_dir
    spark.sparkContext.setCheckpointDir(original_dir)


def test_place_imputation_materializes_each_donor_once_regardless_of_missing_columns(
    spark, tmp_path, scratch
):
    rng = Random(2)

    def generate_registration(**place) -> dict:
        lon = rng.gauss(10, 0.02)
        lat = rng.gauss(50, 0.02)
        return make_registration(
            vehicle_location=f"POINT ({lon:.5f} {lat:.5f})", **place
        )

    places = product(["AA", None], ["Elm", None], ["Oakton", None])
    registrations = [
        generate_registration(state=state, county=county, city=city)
        for state, county, city in places
    ]
    registrations += [generate_registration() for _ in range(20_000)]
    data_dir = write_raw_tables(tmp_path, registrations=registrations)
    assert queries.place_from_location(spark, data_dir).count() == 7
    assert (
        0
        < sum(file.stat().st_size for file in get_data_file_mtimes(scratch))
        < 40 * len(registrations)
    )


def test_catchments_scan_input_once(spark, sample_dir):
    registrations, rows_read = with_read_counter(read_registrations(spark, sample_dir))
    compute_city_catchments(registrations).collect()
    assert rows_read.value == read_registrations(spark, sample_dir).count()
