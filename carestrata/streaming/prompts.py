"""Streaming job that builds prompts for incoming questions."""

from pyspark.sql import DataFrame, SparkSession

from carestrata.privacy.scrubber import Scrubber
from carestrata.retrieval.prompts import PromptBuilder, patient_summaries
from carestrata.retrieval.search import Retriever
from carestrata.sources.scratch import materialize
from carestrata.sources.stored import StoredTable
from carestrata.streaming.job import StreamJob, is_batch_pending


class PromptLog(StreamJob):
    """Appends one scrubbed, grounded prompt per question to a log. Raw text is never stored."""

    def __init__(
        self, spark: SparkSession, destination: str, prompt_builder: PromptBuilder
    ):
        super().__init__(spark, destination)
        self.build_prompts = prompt_builder
        self.prompts = StoredTable(spark, f"{destination}/prompts")

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        destination: str,
        mart: DataFrame,
        passages: DataFrame,
        pii_terms: DataFrame,
    ) -> "PromptLog":
        """Create a prompt log that uses the default prompt.

        Patient summaries are materialized so they are not recomputed for each micro-batch.
        """
        summaries = materialize(patient_summaries(mart))
        builder = PromptBuilder(summaries, Retriever(passages), Scrubber(pii_terms))
        return cls(spark, destination, builder)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.prompts, batch_id):
            self.prompts.append(self.build_prompts(batch), batch_id=batch_id)
