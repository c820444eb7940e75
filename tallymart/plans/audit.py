"""Append-only audit log of mart loads, plus failure notices for alerting."""

from __future__ import annotations

from collections.abc import Callable

from tallymart.functions.times import utc_now
from tallymart.sources.schemas import BIGINT, SCHEMAS, STRING, TIME, columns
from tallymart.sources.warehouse import AUDIT, Warehouse

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

FAILURE_NOTICES_SCHEMA = columns(step=STRING, failed_at=TIME, error_message=STRING)
LARGE_COUNTS_SCHEMA = columns(proc_name=STRING, start_time=TIME, large_count=BIGINT)

_MAX_INT = 2**31 - 1


def describe_error(error: BaseException) -> str:
    """Format an exception as a non-empty string that is safe to store as UTF-8."""
    return f"{type(error).__name__}: {error}".encode(errors="backslashreplace").decode()


def run_audited(
    warehouse: Warehouse, proc_name: str, load_fn: Callable[[Warehouse], int]
) -> int:
    """Run a load with audit logging and return its inserted row count.

    Logs a RUNNING row, then a SUCCESS or FAILED row with the same start time. Errors are re-raised
    after logging, and a killed load leaves only its RUNNING row. The log's count column is 32-bit,
    so larger counts go to `audit.large_counts` instead, under the same name and start time.
    """
    run_key = {"proc_name": proc_name, "start_time": utc_now()}

    def log_status(**fields: object) -> None:
        warehouse.table(AUDIT, "load_logs").log(SCHEMAS["load_logs"], run_key | fields)

    log_status(status=RUNNING)
    try:
        inserted_count = load_fn(warehouse)
    except Exception as error:
        log_status(
            status=FAILED, end_time=utc_now(), error_message=describe_error(error)
        )
        raise
    fits_int32 = inserted_count <= _MAX_INT
    if not fits_int32:
        warehouse.table(AUDIT, "large_counts").log(
            LARGE_COUNTS_SCHEMA, run_key | {"large_count": inserted_count}
        )
    log_status(
        status=SUCCESS,
        end_time=utc_now(),
        rows_affected=inserted_count if fits_int32 else None,
    )
    return inserted_count


def record_failure(warehouse: Warehouse, step: str, error: BaseException) -> None:
    """Append a notice to `audit.failure_notices` for downstream alerting."""
    notice = {
        "step": step,
        "failed_at": utc_now(),
        "error_message": describe_error(error),
    }
    warehouse.table(AUDIT, "failure_notices").log(FAILURE_NOTICES_SCHEMA, notice)
