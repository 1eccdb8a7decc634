"""The end-to-end consent pipeline: ingest, history and merge, with data passed between stages in dated folders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeweir.operators.shape import Run
from lakeweir.plans import history_job, ingest
from lakeweir.plans.consent_model import INGESTED_SCHEMA
from lakeweir.sources.files import scan_batches, list_stored_batch_ids
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.sinks import collect_batch_ids


def run_chain(
    lines_df: DataFrame, table: KeyedTable, root: str, chain_id: str, run: Run
) -> bool:
    """Load raw lines into the history table, combining all their batches into the change set ``chain_id``.

    Each stage writes a completion marker, so a rerun resumes from the first incomplete stage. A change set is rebuilt
    if the table has changed since it was built. Returns whether the change set is merged. If there are no valid events,
    the pipeline stops after ingest, so the lines can be resubmitted.
    """
    spark = lines_df.sparkSession
    prepared_folder = ingest.get_prepared_folder(root)
    if not table.has_label(chain_id) and not history_job.is_change_set_current(
        table, root, chain_id
    ):
        ingest.ingest(lines_df, root)
        batch_ids = set(collect_batch_ids(lines_df)) & set(
            list_stored_batch_ids(spark, prepared_folder)
        )
        if not batch_ids:
            return False
        stored_df = scan_batches(spark, prepared_folder, INGESTED_SCHEMA)
        tags = ingest.CONSENT_INGEST_SPEC.tags
        table_state = table.state()
        prepared_df = stored_df.filter(stored_df.batch_id.isin(batch_ids))
        history_job.build_history(
            prepared_df,
            table.read(),
            root,
            chain_id,
            run,
            tags=tags,
            history_state=table_state,
        )
    history_job.merge_change_set(table, root, chain_id)
    return True
