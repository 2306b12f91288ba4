"""Helpers for checking shuffle skew in an executed query plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def iter_shuffle_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes, in bytes, of each shuffle under an executed plan node."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [node.children().apply(n) for n in range(node.children().size())]
    for child in children:
        yield from iter_shuffle_sizes(child)


def assert_no_shuffle_skew(df: DataFrame) -> None:
    shuffles = list(iter_shuffle_sizes(df._jdf.queryExecution().executedPlan()))
    large_shuffles = [
        sizes for sizes in shuffles if sum(sizes) > max(map(sum, shuffles)) / 2
    ]
    assert large_shuffles and all(
        max(sizes) < 2 * sum(sizes) / len(sizes) for sizes in large_shuffles
    )
