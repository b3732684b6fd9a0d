"""Store extracts for lookup by key, and fetch the source rows for a short date window from them."""

from functools import partial

from billrelay.parameters import DayWindow, Scope
from billrelay.plans.narrowing import NarrowedExtracts
from billrelay.runtime import ScratchSpace, run_in_parallel
from billrelay.sources.extracts import Extracts, table_path, write_extract
from billrelay.sources.hospital_layouts import HOSPITAL_LAYOUTS


def store_extracts(extracts: Extracts, folder: str) -> Extracts:
    """Copy full extracts, sorted by key, into a folder that does not contain any yet.

    The extraction jobs already sort their output, so this is a one-time step for extracts produced elsewhere.
    Subsequent runs and fetches read only the Parquet pages referenced by the bills in their window.
    """
    extracts.check(HOSPITAL_LAYOUTS)
    run_in_parallel(
        extracts.spark,
        [
            partial(write_extract, extracts[table], folder, table)
            for table in HOSPITAL_LAYOUTS
        ],
    )
    return Extracts(extracts.spark, folder, extracts.codes)


def fetch_sources(
    extracts: Extracts, window: DayWindow, folder: str, scope: Scope = Scope.ALL
) -> Extracts:
    """Write the window's completed settlements and all rows they reference as extracts in a new folder.

    Each row is written once with all its columns, however often it is referenced; source duplicates are preserved.
    Code lists are copied in full, so the output contains everything needed to stage or audit the window.
    """
    extracts.check(HOSPITAL_LAYOUTS)
    with ScratchSpace(extracts.spark) as scratch:
        sources = NarrowedExtracts(extracts, scope, window, scratch.keep)

        def write_table(table: str) -> None:
            df = (
                sources.fees_of_periods()
                if table == "inpatient_fees"
                else sources[table]
            )
            df.write.parquet(table_path(folder, table))

        run_in_parallel(
            extracts.spark, [partial(write_table, table) for table in HOSPITAL_LAYOUTS]
        )
    return Extracts(extracts.spark, folder, extracts.codes)
