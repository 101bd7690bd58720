"""Record-level reconciliation of delivered files before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.ingest.ledger import build_record_ledger
from gatekit.ingest.lines import list_folder, read_records_from_uris, renumber_records
from gatekit.ingest.records import validate_headers
from gatekit.loads.upsert import new_run_id
from gatekit.plans.store import Store
from gatekit.quality.gate import BROKEN_QUOTING, THRESHOLD, validate_threshold
from gatekit.quality.rules import REASONS
from gatekit.sources.datasets import create_file_list_df
from gatekit.sources.scratch import materialize


def run_accounting(
    store: Store, source_path: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Run :func:`write_record_ledger` on the CSV file or folder of CSV files at ``source_path``."""
    validate_threshold(threshold)
    uris = list_folder(store.spark, source_path)
    files = create_file_list_df(store.spark, uris)
    records = read_records_from_uris(store.spark, uris)
    return write_record_ledger(store, files, records, threshold)


def write_record_ledger(
    store: Store, files: DataFrame, records: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Append each record's outcome to the ``ledger`` table under a new run id and return the rows.

    ``ledger_files`` lists every file along with any ``missing_columns``. ``ledger_quarantine``
    stores the raw text, line numbers and rejection reasons of malformed and invalid records. A
    failure in one file does not affect the others.
    """
    run_id = new_run_id()

    def append_and_read(table_name: str, df: DataFrame) -> DataFrame:
        table = store.table(table_name)
        table.append(df.withColumn("run_id", F.lit(run_id)))
        return table.read().where(F.col("run_id") == run_id).select(*df.columns)

    records = materialize(renumber_records(records), "records")
    headers = append_and_read("ledger_files", validate_headers(files, records))
    ledger = append_and_read("ledger", build_record_ledger(records, headers, threshold))
    join_keys = ["file_id", "record_no"]
    reason = F.coalesce(REASONS, F.lit(BROKEN_QUOTING)).alias("quarantine_reason")
    rejected_df = ledger.where(F.col("fate").isin("damaged", "invalid")).select(
        *join_keys, reason
    )
    append_and_read(
        "ledger_quarantine", records.drop("broken_quoting").join(rejected_df, join_keys)
    )
    return ledger
