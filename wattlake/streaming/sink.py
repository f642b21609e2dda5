"""Streaming sink that writes micro-batches to a dataset with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wattlake.warehouse.store import Dataset, Transaction


def create_dataset_writer(
    stream: DataFrame,
    path: str,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch`` for each micro-batch in a transaction on the dataset at ``path``.

    The batch ID is committed atomically with the rows, making writes idempotent. If the stream stops
    before Spark checkpoints its progress, the batch replayed on restart is detected and skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        dataset = Dataset.open(batch.sparkSession, path)
        last_committed_id = dataset.batches.get(name, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The saved progress of stream {name} is older than the tables in {path}."
            )
        if batch_id == last_committed_id:
            # Force evaluation: stateful operators only commit their state if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with Transaction(dataset) as transaction:
            write_batch(transaction, batch)
            transaction.mark_batch(name, batch_id)

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{path}/_streams/{name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and then stop. Intended for scheduled runs.

    For a long-running stream, set a trigger on the writer and start it directly instead.
    """
    writer.trigger(availableNow=True).start().awaitTermination()
