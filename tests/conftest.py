import os
import tempfile

import pytest

from aislelens.session import build_session
from aislelens.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="aislelens-test-ckpt-")
    session = build_session("local[8]", app_name="aislelens-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


# Column order of the raw extracts, which differs from the declared order for some tables.
RAW_ORDER = {
    "hh_demographic": ["classification_1", "classification_2", "classification_3", "HOMEOWNER_DESC",
                       "classification_4", "classification_5", "KID_CATEGORY_DESC", "household_key"],
    "campaign_desc": ["DESCRIPTION", "CAMPAIGN", "START_DAY", "END_DAY"],
    "campaign_table": ["DESCRIPTION", "household_key", "CAMPAIGN"],
    "coupon": ["COUPON_UPC", "PRODUCT_ID", "CAMPAIGN"],
}


def raw_ddl(table: str) -> str:
    types = {raw: dtype for raw, _, dtype in SCHEMAS[table]}
    order = RAW_ORDER.get(table, [raw for raw, _, _ in SCHEMAS[table]])
    return ", ".join(f"`{raw}` {types[raw]}" for raw in order)


@pytest.fixture
def make_base(spark, tmp_path):
    """Write small raw tables (lists of tuples in declared column order) and return their folder."""

    def build(tables: dict[str, list[tuple]]) -> str:
        base = str(tmp_path / "tables")
        for table in SCHEMAS:
            rows = tables.get(table, [])
            spark.createDataFrame(rows, raw_ddl(table)).write.mode("overwrite").parquet(
                os.path.join(base, f"{table}.parquet"))
        return base

    return build
