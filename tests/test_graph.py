"""Tests for graph algorithms, checked against Python reference implementations."""

import heapq
import math
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.graph import communities, components, paths, queries
from shelfwise.graph.edges import degrees, neighbour_counts, read_edge_list
from shelfwise.graph.relaxation import propagate_minimum
from shelfwise.session import create_small_dataframe
from shelfwise.workspace import LoopState
from tests.support import assert_rows_equal, select, to_sorted_pandas, write_tables

SCHEMA = "src bigint, dst bigint"


def follows(data_dir):
    return select(
        data_dir,
        "SELECT src, dst, weight FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL",
    )


def ends(edges):
    return {vertex for edge in edges for vertex in edge[:2]}


def successors(edges):
    adjacency = defaultdict(list)
    for src, dst, *weight in edges:
        adjacency[src].append((dst, weight[0] if weight else 1))
    return adjacency


def shortest_path_distances(graph, source):
    distances, frontier = {}, [(0, source)]
    while frontier:
        distance, vertex = heapq.heappop(frontier)
        if vertex not in distances:
            distances[vertex] = distance
            for neighbour, weight in graph[vertex]:
                heapq.heappush(frontier, (distance + weight, neighbour))
    return distances


def strongly_connected_components(edges):
    graph = successors(edges)
    reversed_graph = successors([(dst, src) for src, dst in edges])
    rows = {}
    for vertex in sorted(ends(edges)):
        if vertex not in rows:
            component = (
                shortest_path_distances(graph, vertex).keys()
                & shortest_path_distances(reversed_graph, vertex).keys()
            )
            rows |= {member: (member, vertex, len(component)) for member in component}
    return rows.values()


def test_connected_components(spark, awkward_dir):
    pairs = [edge[:2] for edge in follows(awkward_dir)]
    assert_rows_equal(
        queries.graph_connected_components(spark, awkward_dir),
        strongly_connected_components(pairs + [pair[::-1] for pair in pairs]),
    )


def test_long_chain_forms_single_component(spark, without_broadcast):
    edges_df = (
        spark.range(3000)
        .selectExpr("id AS src", "id + 1 AS dst")
        .union(create_small_dataframe(spark, [(-5, -5)], SCHEMA))
    )
    assert_rows_equal(
        components.connected_components(edges_df),
        [(-5, -5, 1), *((vertex, 0, 3001) for vertex in range(3001))],
    )


def test_strong_components(spark, awkward_dir):
    assert_rows_equal(
        queries.graph_strong_components(spark, awkward_dir),
        strongly_connected_components([edge[:2] for edge in follows(awkward_dir)]),
    )


def test_chained_cycles_form_separate_strong_components(spark):
    cycles = [
        (start + step, start + (step + 1) % 3)
        for start in (0, 10, 20)
        for step in range(3)
    ]
    edges = [*cycles, (0, 10), (10, 15), (15, 20), (7, 7), (22, 99)]
    assert_rows_equal(
        components.strong_components(create_small_dataframe(spark, edges, SCHEMA)),
        strongly_connected_components(edges),
    )


def test_hops_to_landmarks(spark, awkward_dir):
    edges = follows(awkward_dir)
    reversed_graph = successors([(dst, src) for src, dst, _ in edges])
    expected = [
        (vertex, landmark, hops)
        for landmark in {1, 4} & ends(edges)
        for vertex, hops in shortest_path_distances(reversed_graph, landmark).items()
    ]
    assert_rows_equal(
        queries.graph_landmark_hops(spark, awkward_dir, landmarks=(1, 4, 2**50)),
        expected,
    )


def test_weighted_distances(spark, data_dir):
    edges = follows(data_dir)
    distances = shortest_path_distances(
        successors(
            [edge for edge in edges if edge[2] is not None and 0 <= edge[2] < math.inf]
        ),
        42,
    )
    assert_rows_equal(
        queries.graph_weighted_distances(spark, data_dir),
        [(vertex, distances.get(vertex)) for vertex in ends(edges)],
    )


def test_shortcut_edges_speed_up_convergence_on_long_chain(spark, monkeypatch):
    forward_edges = [(vertex, vertex + 1, 1 + vertex % 3) for vertex in range(600)]
    edges = (
        forward_edges
        + [(dst, src, 1) for src, dst, _ in forward_edges[::2]]
        + [(100, 400, 50), (7, 7, 0), (700, 0, 1)]
    )
    save_calls, original_save = [], LoopState.save
    monkeypatch.setattr(
        LoopState,
        "save",
        lambda state, df: save_calls.append(1) or original_save(state, df),
    )
    seeds_df = create_small_dataframe(spark, [(0, 0)], "vertex bigint, value int")
    distances_df = propagate_minimum(
        create_small_dataframe(spark, edges, f"{SCHEMA}, weight int"),
        seeds_df,
        patience=2,
    )
    assert_rows_equal(
        distances_df, shortest_path_distances(successors(edges), 0).items()
    )
    assert len(save_calls) < 60


def test_distances_from_unknown_source_are_null(spark):
    assert_rows_equal(
        paths.distances_from(
            create_small_dataframe(spark, [(1, 2, 1.0)], f"{SCHEMA}, weight double"), 42
        ),
        [(1, None), (2, None)],
    )


def test_transitive_closure_of_long_cycle_with_sink_vertex(spark):
    edges = [(vertex, (vertex + 1) % 21) for vertex in range(21)] + [(0, 50)]
    cycle_distances = [
        (src, dst, (dst - src - 1) % 21 + 1) for src in range(21) for dst in range(21)
    ]
    assert_rows_equal(
        paths.transitive_closure(create_small_dataframe(spark, edges, SCHEMA)),
        cycle_distances + [(src, 50, -src % 21 + 1) for src in range(21)],
    )


def test_pagerank_converges_within_tolerance(spark, data_dir):
    edges = follows(data_dir)
    named_readers = {
        reader
        for (reader,) in select(
            data_dir,
            "SELECT user_id FROM readers WHERE handle IS NOT NULL AND full_name IS NOT NULL",
        )
    }
    index_by_id = {
        reader: i for i, reader in enumerate(sorted(named_readers & ends(edges)))
    }
    src, dst = np.array(
        [
            (index_by_id[src], index_by_id[dst])
            for src, dst, _ in edges
            if src in index_by_id and dst in index_by_id
        ]
    ).T
    expected_ranks = np.ones(len(index_by_id))
    for _ in range(300):
        expected_ranks = 0.15 + 0.85 * np.bincount(
            dst, expected_ranks[src] / np.bincount(src)[src], len(index_by_id)
        )
    ranks_pdf = to_sorted_pandas(queries.graph_top_readers(spark, data_dir), "user_id")
    assert list(ranks_pdf.user_id) == list(index_by_id)
    np.testing.assert_allclose(
        ranks_pdf["rank"], expected_ranks / expected_ranks.mean(), rtol=0.01
    )
    assert set(ranks_pdf.index[ranks_pdf.top_five]) == set(
        ranks_pdf["rank"].nlargest(5).index
    )


def test_label_propagation_rejects_zero_iterations(spark):
    with pytest.raises(ValueError):
        communities.propagate_labels(
            create_small_dataframe(spark, [(1, 2)], SCHEMA), iterations=0
        )


def test_power_iteration_separates_two_cliques(spark, tmp_path):
    cliques = [range(6), range(10, 22)]
    edges = [
        (src, dst, 1.0)
        for clique in cliques
        for src in clique
        for dst in clique
        if src < dst
    ] + [(0, 10, 0.01), (1, 11, -4.0)]
    input_dir = write_tables(
        tmp_path,
        follow_edges=[dict(zip(("src", "dst", "weight"), edge)) for edge in edges],
    )
    clusters_pdf = to_sorted_pandas(
        queries.graph_power_iteration_clusters(spark, input_dir)
    )
    assert sorted(map(sorted, clusters_pdf.groupby("cluster").vertex.agg(list))) == [
        list(clique) for clique in cliques
    ]


def test_edge_list_skips_comments_and_degrees_count_self_loops_twice(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("# from to\n\n2 1\n 2\t1 extra\n3   3\n")
    assert_rows_equal(
        degrees(neighbour_counts(read_edge_list(spark, str(tmp_path)))),
        [(1, 0, 2, 2, 1), (2, 2, 0, 2, 1), (3, 1, 1, 2, 0)],
    )
    assert_rows_equal(
        read_edge_list(spark, str(tmp_path), from_lower_id=True),
        [(1, 2), (1, 2), (3, 3)],
    )


@pytest.mark.parametrize("line", ["7", "7 x"])
def test_read_edge_list_fails_on_malformed_edge(spark, tmp_path, line):
    (tmp_path / "edges.txt").write_text(f"1 2\n{line}\n")
    with pytest.raises(Exception, match="an edge needs two ids"):
        read_edge_list(spark, str(tmp_path)).collect()
