"""Ready-to-run jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``.  Parameters default to
fixed example anchors: person 102 (the most prolific person), 602 and 142,
the name 'Kestrel Ondavy' and movie 7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castgraph.operators import communities, components, cores, costars, cuts, estimates, growth, influence, landmarks, paths, profiles, separation, tabular
from castgraph.plans import graph as graph_build
from castgraph.plans import load, merge, suites
from castgraph.plans.graph import with_properties
from castgraph.plans.store import session_graph, session_tables
from castgraph.session import scratch_path
from castgraph.sources import records
from castgraph.streaming import credits
from castgraph.sources import tables as table_io

# Example anchors used by the ready-made jobs.
PERSON = 102
SOURCE = 602
TARGET = 102
COSTAR_PERSON = 142
NAME = "Kestrel Ondavy"
MOVIE = 7


# Graph build and reconciliation -------------------------------------------

def person_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person vertices with graph ids and JSON properties."""
    return with_properties(session_graph(spark, data_dir).person, "Person")


def movie_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie vertices with graph ids and JSON properties."""
    return with_properties(session_graph(spark, data_dir).movie, "Movie")


def acted_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered ACTED_IN edges."""
    return session_graph(spark, data_dir).acted_in.select("edge_no", "person_id", "movie_id")


def next_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next free id per label."""
    return graph_build.next_ids(session_graph(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six reconciliation counts in one row."""
    return graph_build.load_counts(session_tables(spark, data_dir), session_graph(spark, data_dir))


def orphan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits the graph build drops."""
    return graph_build.orphan_credits(session_tables(spark, data_dir))


def rebuild_graph(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild the graph in ``store``, or in a new one, from the tables; (label, elements, next_id)."""
    return graph_build.rebuild_graph(session_tables(spark, data_dir), store or scratch_path(spark, "rebuild"))


def table_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls per column of the three tables."""
    return table_io.table_null_counts(session_tables(spark, data_dir))


# Table-returning graph queries --------------------------------------------

def filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.filmography(session_graph(spark, data_dir), PERSON, 50)


def costars_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.costars_by_name(session_graph(spark, data_dir), NAME, 100)


def bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.bridges(session_graph(spark, data_dir), SOURCE, TARGET, 10)


def largest_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.largest_cast(session_graph(spark, data_dir))


def costars_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.costars_by_id(session_graph(spark, data_dir), COSTAR_PERSON)


def cast_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.cast_sizes(session_graph(spark, data_dir))


def movie_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.movie_cast(session_graph(spark, data_dir), MOVIE)


def common_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.common_movies(session_graph(spark, data_dir), SOURCE, TARGET)


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.namesakes(session_tables(spark, data_dir).people)


def repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.repeated_titles(session_tables(spark, data_dir).movies)


def name_lookup_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.name_lookup_normalized(session_tables(spark, data_dir).people, NAME)


# Path-returning graph queries ---------------------------------------------

def ego_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.ego_paths(session_graph(spark, data_dir), PERSON, 50)


def first_credit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.first_credit_paths(session_graph(spark, data_dir), 50)


def costar_paths_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.costar_paths_by_name(session_graph(spark, data_dir), NAME, 100)


def bridge_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.bridge_paths(session_graph(spark, data_dir), SOURCE, TARGET, 10)


def largest_cast_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.largest_cast_paths(session_graph(spark, data_dir), 200)


def costar_paths_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.costar_paths_by_id(session_graph(spark, data_dir), COSTAR_PERSON, 100)


def _exported(spark: SparkSession, data_dir: str):
    every_path = paths.costar_paths_by_id(session_graph(spark, data_dir), COSTAR_PERSON, None)
    return paths.export_path_elements(every_path, scratch_path(spark, "paths"))


def path_export_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vertices of every co-star path of person 142, written as JSON."""
    return _exported(spark, data_dir)[0]


def path_export_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edges of every co-star path of person 142, written as JSON."""
    return _exported(spark, data_dir)[1]


# Degrees of separation ----------------------------------------------------

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_io.read_table(spark, data_dir, "pair_requests").select("request_id", "source_id", "target_id")


def degree_1(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.degree_1(session_tables(spark, data_dir).stars, SOURCE, TARGET)


def degree_2_or_less(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.degree_2_or_less(session_tables(spark, data_dir).stars, SOURCE, TARGET)


def bridge_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.bridge_evidence(session_tables(spark, data_dir), SOURCE, TARGET, 1)


def separation_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.separation_degrees(session_graph(spark, data_dir), PERSON, 6)


def separation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.separation_histogram(session_graph(spark, data_dir), PERSON, 6)


def shortest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.shortest_chain(session_graph(spark, data_dir), SOURCE, TARGET, 6)


def movie_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shortest chain of casts between movies 14 and 42."""
    return separation.movie_separation(session_graph(spark, data_dir), 14, 42)


def pair_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.pair_separation(session_graph(spark, data_dir), _requests(spark, data_dir), 6)


def pair_degree_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.pair_degree_checks(session_tables(spark, data_dir).stars, _requests(spark, data_dir))


def pair_bridge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.pair_bridge_counts(session_graph(spark, data_dir), _requests(spark, data_dir))


# Co-star analytics ---------------------------------------------------------

def costar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return costars.costar_counts(session_graph(spark, data_dir))


def most_connected_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return costars.most_connected_people(session_graph(spark, data_dir), 10)


def two_degree_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return costars.two_degree_reach(session_graph(spark, data_dir))


def repeat_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    return costars.repeat_collaborators(session_graph(spark, data_dir))


def costar_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return costars.costar_year_span(session_graph(spark, data_dir))


def top_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    return costars.top_collaborators(session_graph(spark, data_dir), 5)


# Profiles and connected parts ----------------------------------------------

def credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.credit_counts(session_graph(spark, data_dir))


def career_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.career_spans(session_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.degree_distribution(session_graph(spark, data_dir))


def credits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.credits_by_year(session_graph(spark, data_dir))


def dangling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.dangling_ids(session_tables(spark, data_dir))


def repeated_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.repeated_credits(session_tables(spark, data_dir).stars)


def uncredited_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.uncredited_people(session_graph(spark, data_dir))


def empty_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.empty_movies(session_graph(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.connected_components(session_graph(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.component_sizes(session_graph(spark, data_dir))


def influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return influence.influence_scores(session_graph(spark, data_dir))


def network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.network_growth(session_graph(spark, data_dir))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return communities.collaboration_communities(session_graph(spark, data_dir))


def core_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cores.core_levels(session_graph(spark, data_dir))


def cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return cuts.cut_points(session_graph(spark, data_dir))


def separation_index(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the index in ``store``, or in a new folder, with the answers to all requested pairs and its sizes."""
    requests = _requests(spark, data_dir)
    return landmarks.store_index(session_graph(spark, data_dir), requests, store or scratch_path(spark, "separation-index"))


def pair_linked_since(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.pair_linked_since(session_graph(spark, data_dir), _requests(spark, data_dir))


# CSV deliveries -------------------------------------------------------------

def _delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_io.read_table(spark, data_dir, "raw_records").select("record_no", "file", "record")


def csv_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.violations(_delivery(spark, data_dir))


def csv_load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.load_file(_delivery(spark, data_dir), "people.csv")


def csv_load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.load_file(_delivery(spark, data_dir), "movies.csv")


def csv_load_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.load_file(_delivery(spark, data_dir), "stars.csv")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.null_counts(_delivery(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.repeated_keys(_delivery(spark, data_dir))


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into a fresh table store, or refuse it whole."""
    return load.refresh_tables(_delivery(spark, data_dir), scratch_path(spark, "tables"))


def load_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole load job against a fresh, empty store."""
    return load.load_and_build(_delivery(spark, data_dir), scratch_path(spark, "store"))


def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the loaded tables and their graph, then add the delivery to them."""
    store = scratch_path(spark, "merged")
    merge.create_store(session_tables(spark, data_dir), store, session_graph(spark, data_dir))
    return merge.merge_delivery(_delivery(spark, data_dir), store)


# Streaming credits ----------------------------------------------------------

def _streamed(spark: SparkSession, data_dir: str, run, name: str) -> DataFrame:
    tables = session_tables(spark, data_dir)
    # As a pattern, the name stands for one file as well as for a folder of part files.
    stream = credits.credit_stream(spark, f"{data_dir}/stars.parque[t]")
    base = scratch_path(spark, name)
    return run(stream, tables.people, tables.movies, f"{base}/sink", f"{base}/checkpoint")


def streaming_cast_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed(spark, data_dir, credits.run_cast_sizes, "stream-cast-sizes")


def streaming_acted_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed(spark, data_dir, credits.run_acted_in_edges, "stream-edges")


def streaming_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed(spark, data_dir, credits.run_load_counts, "stream-load-counts")


def streaming_orphan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed(spark, data_dir, credits.run_orphan_credits, "stream-orphans")


# Estimates and model-style jobs ----------------------------------------------

def approx_costar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_costar_counts(session_graph(spark, data_dir))


def approx_two_degree_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_two_degree_reach(session_graph(spark, data_dir))


def approx_cast_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_cast_size_quantiles(session_graph(spark, data_dir))


def approx_average_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_average_separation(session_graph(spark, data_dir))


def best_connected_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.best_connected_center(session_graph(spark, data_dir))


def estimate_missing_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.estimate_missing_births(session_graph(spark, data_dir))


# Scripted query sets ---------------------------------------------------------

def tabular_query_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return suites.tabular_query_set(session_graph(spark, data_dir))


def path_query_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return suites.path_query_set(session_graph(spark, data_dir))


def degree_check_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return suites.degree_check_set(session_tables(spark, data_dir), session_graph(spark, data_dir))


def query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return suites.query_suite(session_tables(spark, data_dir), session_graph(spark, data_dir))


def edge_bucketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the credits bucketed by person and by movie; return one layout read back."""
    stars = session_tables(spark, data_dir).stars
    base = scratch_path(spark, "buckets")
    by_person, by_movie = table_io.bucketed_credit_layouts(stars, base)
    return by_person
