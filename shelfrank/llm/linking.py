"""Connected components of a set similarity graph, computed without enumerating all its edges.

The caller provides a few blocking keys (``signs``) per set, such that any two similar sets share
one, and a similarity search that runs within a task. This module partitions the sets across tasks.

1. Each set's leader is the most typical set that shares a blocking key with it. Sets with the same
   leader go to the same partition (``home``), an index of bounded size. An oversized group is split
   across several partitions, and two representatives query each of them to connect the parts.
2. Each partition links its own sets, skipping those that cannot add a new connection. The spanning
   forests of all partitions are merged into components.
3. An edge can now be missing only where two components in different partitions share a blocking
   key. The sets of the smaller component query those partitions, and matching components are merged.

Each member of a large near-duplicate group is thus shuffled once, and very few run a search.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
)
from shelfrank.llm.components import UnionFind, connected_components
from shelfrank.operators.joins import look_up
from shelfrank.operators.ordering import get_partition_count
from shelfrank.sources.scratch import materialize

# Takes a task's sets and the number of hosts (the sets to index), which come first in ascending
# size order. Returns a function that maps a row index to the hosts similar to that row's set.
SearchFactory = Callable[[pa.Table, int], Callable[[int], np.ndarray]]

# Indexes shrink so that every task gets one; this floor keeps cross-index queries from dominating.
_MIN_INDEX_SHINGLES = 50_000
_TIE_BREAK_BITS = 40
_MAX_TYPICALITY = (1 << 62 - _TIE_BREAK_BITS) - 1

_SHUFFLE_COLUMNS = (
    "set_no",
    "set_key",
    "doc_id",
    "copies",
    "n_shingles",
    "merit",
    "signs",
    "node",
    "index",
)
_LINKS_SCHEMA = "set_no long, n_links long, node long, neighbour long"


def cluster_sets(
    sets: DataFrame,
    contents: DataFrame,
    search: SearchFactory,
    index_shingles: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each ``set_key`` with its ``component_id``, the smallest ``doc_id`` in its component.

    ``sets`` has one row per distinct ``set_key``, with its first ``doc_id``, its number of
    ``copies``, its size ``n_shingles``, a ``typicality`` that is highest at the center of a cluster,
    and ``signs``: structs of a blocking key (``sign``) and the maximum size of a match that must be
    found through that key (``reach``). ``contents`` holds the columns that ``search`` needs and is
    joined on ``set_key`` and ``doc_id``.

    With ``count_links``, no search is skipped, and ``n_links`` counts the other documents that each
    copy of the set links to. This is quadratic in the size of a near-duplicate group.
    """
    sets = materialize(sets.withColumn("set_no", monotonically_increasing_id()), "sets")
    candidates = materialize(_find_candidates_with_leaders(sets), "led-sets")
    total_shingles = candidates.agg(F.sum("n_shingles")).first()[0] or 0
    shingles_per_task = max(
        total_shingles // get_partition_count(sets.sparkSession), _MIN_INDEX_SHINGLES
    )
    linker = _Linker(search, min(index_shingles, shingles_per_task), count_links)

    assigned_sets, representatives = linker.homes(candidates, total_shingles)
    links = linker.at_home(assigned_sets, representatives, contents)
    roots = connected_components(links.filter("node != neighbour"))
    components = _replace_nodes_with_roots(
        roots, sets.withColumn("node", col("set_no"))
    )
    if cross_candidates := linker.open_questions(
        _replace_nodes_with_roots(roots, assigned_sets)
    ):
        cross_links = linker.abroad(*cross_candidates, contents)
        components = _replace_nodes_with_roots(
            connected_components(cross_links.filter("node != neighbour")), components
        )
        links = links.union(cross_links)

    components = materialize(components.drop("signs"), "classes")
    component_ids = components.groupBy("node").agg(
        F.min("doc_id").alias("component_id")
    )
    components = look_up(components, component_ids, ["node"])
    if not count_links:
        return components.select("set_key", "component_id")
    link_counts = links.groupBy("set_no").agg(F.sum("n_links").alias("to_others"))
    n_links = (col("copies") - 1 + zeroifnull("to_others")).alias("n_links")
    return components.join(link_counts, "set_no", "left").select(
        "set_key", "component_id", n_links
    )


def assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and component; a null ``set_key`` is a singleton."""
    keyed_rows = rows.filter(isnotnull("set_key")).select(
        "doc_id", "n_shingles", "set_key"
    )
    linked_rows = look_up(keyed_rows, components, ["set_key"]).drop("set_key")
    # Keep the many null-key rows out of the join, where they would all land in one partition.
    singleton_cols = {"component_id": col("doc_id"), "n_links": lit(0)}
    return linked_rows.union(
        rows.filter(isnull("set_key"))
        .withColumns(singleton_cols)
        .select(linked_rows.columns)
    )


def get_blocking_keys(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened blocking keys of a task's sets and the per-set offsets."""
    blocking_keys = sets["signs"].combine_chunks()
    return blocking_keys.flatten().field("sign").to_numpy(), lengths_to_offsets(
        blocking_keys.value_lengths().to_numpy()
    )


@dataclass(frozen=True)
class _Linker:
    """Partitions sets into indexes of about ``capacity`` shingles and searches each index."""

    search: SearchFactory
    capacity: int
    count_links: bool

    def homes(self, candidates: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
        """Return sets with a ``home`` partition, and group representatives with each ``index`` to query."""
        representatives = array(
            max_by("set_no", "merit"), min_by("set_no", xxhash64("set_key"))
        )
        oversized_groups = self._overfull(
            candidates, "leader", representatives.alias("envoys")
        )

        def get_salted_partition(salt: Column) -> Column:
            return xxhash64("leader", salt)

        shared_partition = pmod(xxhash64("leader"), lit(1 + total // self.capacity))
        salted_partition = get_salted_partition(pmod(xxhash64("set_key"), "parts"))
        partition = when(isnull("parts"), shared_partition).otherwise(salted_partition)
        assigned_sets = candidates.join(
            oversized_groups.drop("envoys"), "leader", "left"
        )
        assigned_sets = assigned_sets.withColumns(
            {"home": partition, "node": col("set_no")}
        ).drop("parts")
        group_partitions = transform(
            sequence(lit(0), col("parts") - 1), get_salted_partition
        )
        queries = oversized_groups.withColumn(
            "set_no", explode(array_distinct("envoys"))
        )
        queries = queries.select("set_no", explode(group_partitions).alias("index"))
        return assigned_sets, assigned_sets.join(queries, "set_no").filter(
            "index != home"
        )

    def at_home(
        self, assigned_sets: DataFrame, representatives: DataFrame, contents: DataFrame
    ) -> DataFrame:
        """Find links within each partition. Link counting omits representatives to avoid double counts."""
        rows = _select_shuffle_columns(
            assigned_sets.withColumn("index", col("home")), is_host=True
        )
        rows = (
            rows
            if self.count_links
            else rows.union(_select_shuffle_columns(representatives, is_host=False))
        )
        return self._searched(
            rows.withColumn("batch", lit(0)), contents, among_hosts=True
        )

    def open_questions(
        self, assigned_sets: DataFrame
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the hosts and queries of each ``index`` that may have a missing link, or ``None``."""
        if self.count_links:
            ranked_sets = assigned_sets.withColumn("rank", col("home"))
        else:
            component_sizes = assigned_sets.groupBy("node").count()
            ranked_sets = look_up(assigned_sets, component_sizes, ["node"]).withColumn(
                "rank", struct("count", "node")
            )
        ranked_sets = materialize(ranked_sets, "ranked-sets")
        blocking_keys = ranked_sets.select(
            "set_no", "n_shingles", "home", "rank", inline("signs")
        )
        spans_partitions = (F.min("home") < F.max("home")).alias("is_spread")
        cross_partition_keys = (
            blocking_keys.groupBy("sign")
            .agg(
                F.min("rank").alias("lowest"),
                F.max("rank").alias("highest"),
                spans_partitions,
            )
            .filter("is_spread AND lowest < highest")
        )
        blocking_keys = materialize(
            look_up(blocking_keys, cross_partition_keys, ["sign"], "inner"),
            "contested-signs",
        )
        host_keys = blocking_keys.filter("rank > lowest").withColumnRenamed(
            "home", "index"
        )
        routing_table = host_keys.groupBy("sign", "index").agg(
            F.max("rank").alias("top"), *_size_bound_aggregates()
        )
        queries = materialize(
            look_up(
                blocking_keys.filter("rank < highest"), routing_table, ["sign"], "inner"
            )
            .filter(expr("index != home AND rank < top") & _passes_size_filter())
            .select("set_no", "index")
            .distinct()
            .join(ranked_sets, "set_no"),
            "visits",
        )
        if queries.isEmpty():
            return None
        hosts = host_keys.select("set_no", "index").distinct()
        hosts = hosts.join(queries.select("index").distinct(), "index", "left_semi")
        return hosts.join(ranked_sets, "set_no"), queries

    def abroad(
        self, hosts: DataFrame, visits: DataFrame, contents: DataFrame
    ) -> DataFrame:
        """Find cross-partition links. An index with many queries is built once per query batch."""
        n_batches = coalesce("parts", lit(1))
        all_batches = sequence(lit(0), n_batches - 1)
        query_batch = array(pmod(xxhash64("set_key", "index"), n_batches))
        batches = when(col("is_host"), all_batches).otherwise(query_batch)
        rows = _select_shuffle_columns(hosts, is_host=True).union(
            _select_shuffle_columns(visits, is_host=False)
        )
        rows = rows.join(self._overfull(visits, "index"), "index", "left")
        rows = rows.withColumn("batch", explode(batches))
        return self._searched(rows, contents, among_hosts=False)

    def link(self, sets: pa.Table, among_hosts: bool) -> pa.Table:
        """Return a task's links as a spanning forest over the sets' nodes, with per-set link counts."""
        sets = sets.sort_by([("is_host", "descending"), ("n_shingles", "ascending")])
        nodes, copies, is_host = (
            sets[name].to_numpy() for name in ("node", "copies", "is_host")
        )
        n_links = np.zeros(len(sets), np.int64)
        forest = UnionFind(len(sets))
        # Representatives may be sent to a salted partition that received no sets to index.
        if n_hosts := int(is_host.sum()):
            find_matches = self.search(sets, n_hosts)
            hosts = (
                range(n_hosts)
                if self.count_links
                else _iter_unresolved_hosts(sets[:n_hosts], forest)
            )
            for query in chain(range(n_hosts, len(sets)), hosts if among_hosts else ()):
                matches = find_matches(query)
                if len(matches := matches[matches != query]):
                    n_links[query] += copies[matches].sum()
                    n_links[matches] += 0 if is_host[query] else copies[query]
                    forest.unite(np.append(matches, query))

        roots = forest.roots(np.arange(len(sets)))
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        links = {"n_links": n_links, "node": nodes, "neighbour": min_nodes[roots]}
        should_emit = (n_links > 0) | (nodes != min_nodes[roots])
        return pa.table({"set_no": sets["set_no"], **links}).filter(should_emit)

    def _searched(
        self, rows: DataFrame, contents: DataFrame, among_hosts: bool
    ) -> DataFrame:
        task_groups = rows.join(contents, ["set_key", "doc_id"]).groupBy(
            "index", "batch"
        )
        links = task_groups.applyInArrow(
            lambda sets: self.link(sets, among_hosts), _LINKS_SCHEMA
        )
        return materialize(links, "links")

    def _overfull(self, rows: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
        n_parts = least(ceil(F.sum("n_shingles") / self.capacity), count("*")).alias(
            "parts"
        )
        return materialize(
            rows.groupBy(key).agg(n_parts, *extra_aggs).filter("parts > 1"), "overfull"
        )


def _find_candidates_with_leaders(sets: DataFrame) -> DataFrame:
    """Return sets with shared, size-compatible blocking keys, with only those keys and a ``leader``."""
    typicality = least(greatest("typicality", lit(0)), lit(_MAX_TYPICALITY)).cast(
        "long"
    )
    tie_break = shiftrightunsigned(xxhash64("set_key"), 64 - _TIE_BREAK_BITS)
    sets = sets.withColumn("merit", shiftleft(typicality, _TIE_BREAK_BITS) + tie_break)
    blocking_keys = sets.select("set_no", "n_shingles", "merit", inline("signs"))
    key_aggs = count("*").alias("holders"), F.max("merit").alias("leader")
    shared_keys = (
        blocking_keys.groupBy("sign")
        .agg(*key_aggs, *_size_bound_aggregates())
        .filter("holders > 1")
    )
    candidate_keys = collect_list(struct("sign", "reach")).alias("signs")
    return (
        look_up(blocking_keys.drop("merit"), shared_keys, ["sign"], "inner")
        .filter(_passes_size_filter())
        .groupBy("set_no")
        .agg(F.max("leader").alias("leader"), candidate_keys)
        .join(sets.drop("signs"), "set_no")
    )


def _size_bound_aggregates() -> list[Column]:
    return [F.min("n_shingles").alias("smallest"), F.max("reach").alias("furthest")]


def _passes_size_filter() -> Column:
    """Check a set's size and ``reach`` against its blocking key's ``_size_bound_aggregates``."""
    return expr("smallest <= reach AND n_shingles <= furthest")


def _select_shuffle_columns(sets: DataFrame, is_host: bool) -> DataFrame:
    return sets.select(*_SHUFFLE_COLUMNS, lit(is_host).alias("is_host"))


def _replace_nodes_with_roots(roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Replace each set's ``node`` with the root of its component."""
    joined = sets.join(roots, "node", "left")
    return joined.withColumn("node", coalesce("root", "node")).drop("root")


def _iter_unresolved_hosts(hosts: pa.Table, forest: UnionFind) -> Iterator[int]:
    """Yield hosts, most typical first, that may add a connection to the current state of ``forest``.

    The head of a blocking key's posting list is its most typical host. A host already connected to
    the heads of all its keys is skipped: any match that is also skipped is connected to one of the
    same heads. A head also checks the members of its lists, so a single search covers them all.
    """
    blocking_keys, offsets = get_blocking_keys(hosts)
    host_indices = list_parent_indices(offsets)
    priorities = hosts["merit"].to_numpy()
    order = np.lexsort((-priorities[host_indices], blocking_keys))
    postings = host_indices[order]
    posting_offsets = run_offsets(blocking_keys[order])
    list_ids = np.empty_like(order)
    list_ids[order] = list_parent_indices(posting_offsets)
    heads = postings[posting_offsets[:-1]]
    lengths = np.diff(posting_offsets)
    for host in np.argsort(-priorities, kind="stable").tolist():
        host_list_ids = list_ids[offsets[host] : offsets[host + 1]]
        headed_list_ids = host_list_ids[heads[host_list_ids] == host]
        members = postings[
            concat_ranges(posting_offsets[headed_list_ids], lengths[headed_list_ids])
        ]
        roots = forest.roots(np.concatenate([[host], heads[host_list_ids], members]))
        if (roots != roots[0]).any():
            yield host
