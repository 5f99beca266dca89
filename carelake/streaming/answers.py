"""Streaming question answering against a static index."""

from pyspark.sql import DataFrame

from carelake.retrieval.answers import Retriever
from carelake.streaming.ledger import MicroBatchTable
from carelake.streaming.runner import run_batches


def answer_question_stream(
    questions: DataFrame,
    retriever: Retriever,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append each micro-batch's answers to the `answers` table and return that table."""
    answers_table = MicroBatchTable(
        questions.sparkSession, f"{output_dir}/answers", retriever.answer_schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers_table.record(batch_id, retriever.answers(batch_df))

    run_batches(questions, output_dir, process_batch, trigger_interval)
    return answers_table.read()
