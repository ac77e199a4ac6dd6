"""Merkle manifest for a dataset: a root digest covering all rows, with a short inclusion proof for each row.

The rows of each group, such as a language, form a subtree ordered by id. The roots of these subtrees (subroots) form
a top-level tree ordered by group. Each node is the SHA-256 of up to ``arity`` child digests, all hex-encoded.

Nodes are content-addressed records mapping a digest to its children, so identical subtrees are stored once. A row's
``route`` is its path from the root: the rank of its group followed by its rank within the group, both in base
``arity``. Each digit selects a child at one level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_insert,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from sheetledger.llm.tables import checkpoint
from sheetledger.operators.joins import lookup
from sheetledger.operators.ordered import add_running_sums_and_lags
from sheetledger.sources.filesystem import Location, SharedPath
from sheetledger.sources.scratch import scratch_scope

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_PROOF_EXPR = (
    "CAST(array() AS array<struct<position: int, siblings: array<string>>>)"
)
_PARENT_PATH_EXPR = "left(route, length(route) - 1)"
# Broadcast a tree level if its nodes can have at most this many children in total.
_MAX_BROADCAST_CHILDREN = 1 << 15


def leaf_digest(fields: Sequence[str | Column] = DOCUMENT_FIELDS) -> Column:
    """Compute a row's SHA-256, encoding nulls as ``-`` and other values as ``<UTF-8 byte length>:<text>``."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a ``leaf`` and its ``proof``. Comparing it with the trusted root verifies the row."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(
            array_join(array_insert(step.siblings, step.position + 1, digest), ""), 256
        )

    return aggregate(proof, leaf, hash_parent)


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as ``entries`` (``doc_id``, ``leaf``, ``route``) and ``nodes`` (``digest``, ``children``).

    Nodes are partitioned by ``depth``, so each traversal step reads only one level. Subroots are at ``subroot_depth``
    and the deepest leaves at ``height``. ``root`` is None for an empty dataset.
    """

    entries: DataFrame
    nodes: DataFrame
    root: str | None
    fields: Sequence[str]
    arity: int
    subroot_depth: int
    height: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        group: str = "lang",
        arity: int = 8,
        carry: Sequence[Column] = (),
    ) -> "Manifest":
        """Build a manifest by hashing the full values of ``fields`` in every row.

        Columns in ``carry`` are passed through to ``entries``; other columns are ignored.

        The last set of siblings in a level is hashed even if it has only one node, but a tree with a single leaf or
        subroot uses it as the root. Null groups and ids sort first, and strings sort by their UTF-8 bytes. Duplicate
        rows each get a leaf, and ties on id are broken by leaf digest. Empty strings and nulls hash differently. Texts
        of any length are read once and never shuffled. Ranking uses range partitioning, so one group may hold all rows.
        """
        if not 2 <= arity <= 36:
            raise ValueError("the arity must be from 2 to 36")
        with scratch_scope() as scope:
            leaves = docs.select(
                "doc_id",
                struct(group).alias("_group"),
                leaf_digest(fields).alias("leaf"),
                *carry,
            )
            leaves_with_paths, subroot_depth = _assign_tree_paths(leaves, arity)
            entries = scope.keep(checkpoint(leaves_with_paths))
        height = entries.selectExpr("max(length(route))").first()[0] or 0

        def get_leaves_at(depth: int) -> DataFrame:
            return entries.filter(length("route") == depth).selectExpr(
                "route", "leaf AS digest"
            )

        level = get_leaves_at(height)
        node_dfs = [
            level.selectExpr("0 AS depth", "digest", "array(digest) AS children").limit(
                0
            )
        ]
        for depth in reversed(range(height)):
            parents = checkpoint(
                level.groupBy(expr(f"{_PARENT_PATH_EXPR} AS parent"))
                .agg(
                    expr("sort_array(collect_list((route, digest))).digest AS children")
                )
                .selectExpr(
                    "parent AS route",
                    "sha2(array_join(children, ''), 256) AS digest",
                    "children",
                )
            )
            node_dfs.append(
                parents.selectExpr(f"{depth} AS depth", "digest", "children").distinct()
            )
            level = parents.drop("children").union(get_leaves_at(depth))
        root = level.selectExpr("max(digest)").first()[0]
        return cls(
            entries,
            reduce(DataFrame.union, node_dfs),
            root,
            list(fields),
            arity,
            subroot_depth,
            height,
        )

    def write(self, directory: Location) -> None:
        """Write the manifest to a new directory. The header is written last and serves as the completion marker."""
        path = SharedPath(self.entries.sparkSession, directory)
        self.entries.write.parquet(str(path / "entries"))
        self.nodes.write.partitionBy("depth").parquet(str(path / "nodes"))
        header_fields = ("root", "fields", "arity", "subroot_depth", "height")
        (path / "header.json").create_json(
            {name: getattr(self, name) for name in header_fields}
        )

    @classmethod
    def read(cls, spark: SparkSession, directory: Location) -> "Manifest":
        path = SharedPath(spark, directory)
        nodes = spark.read.schema(
            "digest string, children array<string>, depth int"
        ).parquet(str(path / "nodes"))
        return cls(
            spark.read.parquet(str(path / "entries")),
            nodes,
            **(path / "header.json").read_json(),
        )

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add the ``leaf``, ``subroot`` and ``proof`` for each ``route`` in ``requests``, e.g. a subset of ``entries``.

        A proof lists each node's ``position`` among its ``siblings``, from the leaf up. All three columns are null if
        the route is null or not in the tree. Shared route prefixes are traversed together, so each node is read once
        regardless of how many rows are below it.
        """
        request_rows = requests.select(
            struct("*").dropFields("leaf", "subroot", "proof").alias("row"), "route"
        )
        if self.height == 0:
            resolved = self._at_root(
                request_rows.withColumn("digest", when(col("route") == "", self._root))
            )
        else:
            request_rows = request_rows.withColumn("route", expr(_PARENT_PATH_EXPR))
            # Force a sort-merge join: proof steps compress so well that their file size would trigger a broadcast.
            parents = lookup(
                request_rows,
                self._descend(request_rows.select("route")).hint("merge"),
                "route",
                "left",
            )
            resolved = self._step_down(parents, "right(row.route, 1)", "row")
        output_exprs = {
            "leaf": "digest",
            "subroot": "subroot",
            "proof": "reverse(steps)",
        }
        return resolved.selectExpr(
            "row.*",
            *(
                f"IF(digest IS NULL, NULL, {output_exprs[name]}) AS {name}"
                for name in output_exprs
            ),
        )

    def verify(self, claims: DataFrame) -> DataFrame:
        """Verify each ``claimed`` leaf, adding ``root``, ``folded_root`` and ``verified`` to the ``prove`` output."""
        with_roots = self.prove(claims).withColumns(
            {
                "root": self._root,
                "folded_root": folded_root(col("claimed"), col("proof")),
            }
        )
        return with_roots.withColumn("verified", expr("(folded_root = root) IS TRUE"))

    def verify_copy(self, docs: DataFrame) -> DataFrame:
        """Run ``verify`` on each row of a full or partial copy of the dataset, identified by ``doc_id``.

        Each row is checked against the first entry with the same leaf digest, falling back to the first entry with the
        same id. Unknown ids fail verification.
        """
        by_leaf = self.entries.groupBy(expr("leaf AS claimed")).agg(
            expr("min(route) AS own_route")
        )
        by_id = self.entries.groupBy("doc_id").agg(expr("min(route) AS route"))
        claims = docs.select("doc_id", leaf_digest(self.fields).alias("claimed"))
        with_paths = lookup(
            lookup(claims, by_leaf, "claimed", "left"), by_id, "doc_id", "left"
        )
        return self.verify(
            checkpoint(
                with_paths.selectExpr(
                    "doc_id", "claimed", "coalesce(own_route, route) AS route"
                )
            )
        )

    @property
    def _root(self) -> Column:
        return lit(self.root).cast("string")

    @staticmethod
    def _at_root(df: DataFrame) -> DataFrame:
        """Initialize a traversal at each row's ``digest``, with an empty ``route`` and no proof ``steps``."""
        return df.withColumns(
            {
                "route": lit(""),
                "subroot": col("digest"),
                "steps": expr(_EMPTY_PROOF_EXPR),
            }
        )

    def _descend(self, targets: DataFrame) -> DataFrame:
        """Return every node along each ``route`` in ``targets``, with its ``children`` and ``steps`` from the root."""
        edges = checkpoint(
            targets.filter("route != ''")
            .distinct()
            .selectExpr("route", "explode(sequence(0, length(route) - 1)) AS depth")
            .selectExpr(
                "depth",
                "left(route, depth) AS route",
                "substr(route, depth + 1, 1) AS digit",
            )
            .distinct()
        )

        def select_level(df: DataFrame, depth: int) -> DataFrame:
            join_strategy = (
                "broadcast"
                if self.arity ** (depth + 1) <= _MAX_BROADCAST_CHILDREN
                else "merge"
            )
            return df.filter(f"depth = {depth}").drop("depth").hint(join_strategy)

        visited = [
            checkpoint(self._at_root(self.nodes.filter("depth = 0").drop("depth")))
        ]
        for depth in range(1, self.height):
            frontier = self._step_down(
                visited[-1].join(select_level(edges, depth - 1), "route"), "digit"
            )
            visited.append(
                checkpoint(lookup(frontier, select_level(self.nodes, depth), "digest"))
            )
        return reduce(DataFrame.unionByName, visited)

    def _step_down(
        self, nodes: DataFrame, digit_expr: str, *passthrough_columns: str
    ) -> DataFrame:
        """Move from each node to the child selected by ``digit_expr``, appending its siblings to the proof steps."""
        siblings_expr = f"concat(slice(children, 1, position), slice(children, position + 2, {self.arity}))"
        return nodes.selectExpr(
            "*", f"int(conv({digit_expr}, 36, 10)) AS position"
        ).selectExpr(
            *passthrough_columns,
            f"concat(route, {digit_expr}) AS route",
            "get(children, position) AS digest",
            f"IF(length(route) < {self.subroot_depth}, get(children, position), subroot) AS subroot",
            f"array_append(steps, (position, {siblings_expr} AS siblings)) AS steps",
        )


def _assign_tree_paths(leaves: DataFrame, arity: int) -> tuple[DataFrame, int]:
    """Return ``leaves`` with ``_group`` replaced by ``route``, and the length of the route's group prefix."""
    numbered = checkpoint(
        leaves.selectExpr("*", "monotonically_increasing_id() AS _serial", "1 AS _row")
    )
    ranked = add_running_sums_and_lags(
        numbered, ["_group"], ["doc_id", "leaf", "_serial"], sums=["_row"]
    )
    groups = numbered.select("_group", "_row").distinct().withColumn("_all", lit(0))
    ranked_groups = add_running_sums_and_lags(
        groups, ["_all"], ["_group"], sums=["_row"]
    )
    width_expr = f"IF(total__row = 1, 0, length(conv(total__row - 1, 10, {arity})))"
    digits_expr = f"lpad(conv(running__row - 1, 10, {arity}), {width_expr}, '0')"
    prefixes = checkpoint(
        ranked_groups.selectExpr("_group", f"{digits_expr} AS _start")
    )
    with_paths = lookup(ranked, prefixes, "_group").select(
        *leaves.columns, expr(f"concat(_start, {digits_expr}) AS route")
    )
    return (
        with_paths.drop("_group"),
        prefixes.selectExpr("max(length(_start))").first()[0] or 0,
    )
