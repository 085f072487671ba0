"""Ranker models and their persistence as a table with one row per tree."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, size, zeroifnull

from shelfrank.ranking.tree import Tree, tree_columns_ddl
from shelfrank.session import create_local_dataframe
from shelfrank.sources import files
from shelfrank.sources.shop import MissingTableError

TREE_TABLE_SCHEMA = f"tree_id bigint, objective string, member_no int, round_no int, {tree_columns_ddl()}"

# Rankers are broadcast in full to every executor. Their size depends on hyperparameters, not data
# volume; this limit is four times the largest ensemble trained with the default configuration.
MAX_LEAVES = 1_000_000


@dataclass(frozen=True)
class Ranker:
    """Boosted trees, in ascending ``round_no`` order, whose leaf values sum to one raw score."""

    objective: str
    member_no: int
    trees: Mapping[int, Tree]

    @property
    def features(self) -> set[str]:
        """The features that the trees split on."""
        return {name for tree in self.trees.values() for name in tree.split_feature}

    @property
    def leaves(self) -> int:
        """The total number of leaves across all trees."""
        return sum(len(tree.leaf_value) for tree in self.trees.values())

    def up_to(self, last_round: int) -> "Ranker":
        """Return a copy of the ranker truncated after ``last_round``."""
        return replace(
            self,
            trees={
                round_no: tree
                for round_no, tree in self.trees.items()
                if round_no <= last_round
            },
        )


def check_model_size(num_leaves: int) -> None:
    """Raise ``ValueError`` if rankers with this many leaves are too large to broadcast."""
    if num_leaves > MAX_LEAVES:
        raise ValueError(
            f"Rankers with {num_leaves:,} leaves are more than the {MAX_LEAVES:,} that can be sent to "
            "the executors at once; train and score with a part of them at a time"
        )


def build_tree_table(spark: SparkSession, rankers: Iterable[Ranker]) -> DataFrame:
    """Convert rankers to a DataFrame with one row per tree, ready to be written."""
    rows = (
        (ranker.objective, ranker.member_no, round_no, *tree)
        for ranker in rankers
        for round_no, tree in ranker.trees.items()
    )
    return create_local_dataframe(
        spark,
        ((tree_id, *row) for tree_id, row in enumerate(rows, 1)),
        TREE_TABLE_SCHEMA,
    )


def read_tree_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the tree table saved at ``path``."""
    if not files.exists(spark, path):
        raise MissingTableError(f"There are no saved rankers at {path}")
    return spark.read.schema(TREE_TABLE_SCHEMA).parquet(path)


def load_rankers(trees: DataFrame) -> list[Ranker]:
    """Load the rankers from a tree table, sorted by objective and ensemble member."""
    check_model_size(trees.agg(zeroifnull(F.sum(size("leaf_value")))).first()[0])
    table = trees.select("objective", "member_no", "round_no", *Tree._fields).toArrow()
    trees_by_ranker = defaultdict(dict)
    for objective, member_no, round_no, *fields in sorted(
        zip(*table.to_pydict().values())
    ):
        trees_by_ranker[objective, member_no][round_no] = Tree(*fields)
    return [
        Ranker(*key, trees_by_round) for key, trees_by_round in trees_by_ranker.items()
    ]


def feature_importance(
    trees: DataFrame, objectives: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return each feature's mean split count across an objective's rankers, or 0 if unused."""
    member_counts = trees.groupBy("objective").agg(
        count_distinct("member_no").alias("members")
    )
    split_counts = (
        trees.select("objective", explode("split_feature").alias("feature"))
        .groupBy("objective", "feature")
        .count()
    )
    requested_pairs = [
        (objective, feature) for objective in objectives for feature in features
    ]
    importance = zeroifnull(col("count") / col("members")).alias("importance")
    return (
        create_local_dataframe(
            trees.sparkSession, requested_pairs, "objective string, feature string"
        )
        .join(split_counts, ["objective", "feature"], "left")
        .join(member_counts, "objective", "left")
        .select("objective", "feature", importance)
    )
