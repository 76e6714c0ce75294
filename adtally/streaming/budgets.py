"""Track each campaign's actual spend against its budget as reports and corrections arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.reports.money import (
    REPORT_ORDER,
    compute_budget_status,
    filter_complete_reports,
)
from adtally.schemas import CAMPAIGN_SPEND
from adtally.sources.dataset import Dataset
from adtally.sources.tables import Store
from adtally.streaming.job import StreamJob


class BudgetOverrunJob(StreamJob):
    """Keeps the latest report per campaign and day, and recomputes the affected budget statuses."""

    name = "budget_overruns"
    schema = CAMPAIGN_SPEND
    row_identity = ("report_id",)

    def __init__(self, data: Dataset, store: Store) -> None:
        super().__init__(data, store)
        partition = self.by_hash("campaign_id")
        self.budgets = store.table(
            "budget_overruns", key=["campaign_id"], partition=partition
        )
        self.reports = self.state.table(
            "latest_reports",
            key=["campaign_id", "spend_date"],
            schema=CAMPAIGN_SPEND.toDDL(),
            partition=partition,
        )

    def archive(self) -> DataFrame:
        return self.data.campaign_spend

    def arrival_order(self) -> Column:
        return F.col("reported_at")

    def seed(self) -> None:
        self.budgets.replace(
            compute_budget_status(self.data.campaigns, self.reports.read())
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_complete_reports(stream_df)

    def store_batch(self, batch: DataFrame, tag: str) -> None:
        latest = F.max_by(F.struct(*batch.columns), F.struct(*REPORT_ORDER)).alias(
            "report"
        )
        self.reports.upsert(
            self.reports.combined_with(batch, latest).select("report.*"), tag
        )
        affected_ids = batch.select("campaign_id").distinct()
        campaigns = self.data.campaigns.join(affected_ids, "campaign_id", "left_semi")
        daily_spend = self.reports.read_matching(affected_ids, on=["campaign_id"])
        self.budgets.upsert(compute_budget_status(campaigns, daily_spend), tag)

    def result(self) -> DataFrame:
        return self.budgets.read()


def run_stream_budget_overruns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Track each campaign's reported spend against its budget, including the first overrun date."""
    return BudgetOverrunJob(Dataset(spark, data_dir), Store(spark, output_dir)).run(
        inbox
    )
