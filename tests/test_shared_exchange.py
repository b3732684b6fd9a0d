"""Test an exchange store shared by two synthetic hospitals with identical bill keys and timestamps."""

from dataclasses import replace

import pytest

from billrelay.defaults import INSTITUTION, RUN_TIME, WINDOW
from billrelay.jobs.repair import repair
from billrelay.sources.lease import WriterConflict
from billrelay.sources.stores import ExchangeStore

OTHER_INSTITUTION = replace(INSTITUTION, code="H/2=*二", name="Other Hospital")


def test_institution_partition_lease_blocks_concurrent_writer_and_store_overwrite(
    spark, tmp_path
):
    store = ExchangeStore.create(spark, f"{tmp_path}/shared")
    with store.of(INSTITUTION).writing(), store.of(OTHER_INSTITUTION).writing():
        with pytest.raises(WriterConflict), store.of(OTHER_INSTITUTION).writing():
            pass
        with pytest.raises(WriterConflict):
            ExchangeStore.create(spark, store.folder)
    with pytest.raises(ValueError, match="name the institution"):
        store.withdraw(store.read("header"))
