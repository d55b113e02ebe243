"""Tests that cached blocks are streamed to a task in Arrow batches of bounded size."""

from stayrisk.operators.blocks import CachedBlocks


def test_task_receives_blocks_in_bounded_batches(spark):
    random_exprs = ", ".join(f"rand({seed})" for seed in range(1, 16))
    df = spark.range(0, 200_000, 1, 2).selectExpr(
        "rand(0) AS draw", f"array({random_exprs}) AS vector"
    )

    def get_batch_sizes(batches):
        return (type(batch).from_pydict({"bytes": [batch.nbytes]}) for batch in batches)

    with CachedBlocks.of(df, 200_000) as blocks:
        batch_sizes = [
            row.bytes
            for row in blocks.table.coalesce(1)
            .mapInArrow(get_batch_sizes, "bytes bigint")
            .collect()
        ]
    assert sum(batch_sizes) > 16 << 20
    assert max(batch_sizes) < 6 << 20
