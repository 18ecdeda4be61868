"""Test JDBC extracts against an in-memory Derby database running in the test JVM."""

import uuid
from dataclasses import replace

import pytest

from tailwatch.cli import main
from tailwatch.sources.store import Table
from tests.support import parse_timestamp, to_sorted_tuples

SETUP_STATEMENTS = [
    """CREATE TABLE kpis (timeid DATE, aircraftid VARCHAR(20), flighthours DECIMAL(6, 2),
                          flightcycles SMALLINT, delayedminutes BIGINT, remark VARCHAR(20))""",
    """INSERT INTO kpis VALUES
       ('2024-02-24', 'XY-AAA', 1.25, 1, 15, 'a'), ('2024-02-24', 'XY-AAA', 1.25, 1, 15, 'b'),
       ('2024-02-27', 'XY-BBB', 6, 1, 5, 'c'), ('2024-03-01', 'xy-ccc ', NULL, 2, -5, 'd'),
       ('1900-01-01', 'XY-AAA', 0, 0, 0, 'e'), (NULL, NULL, 1, 1, 1, 'f')""",
    """CREATE TABLE reports (interruption_id BIGINT, aircraftregistration VARCHAR(20),
                             starttime TIMESTAMP, subsystem VARCHAR(20))""",
    """INSERT INTO reports VALUES
       (-5, 'XY-AAA', '2024-03-01 00:00:00', '3453'),
       (2, 'xy-aaa ', '2024-03-01 23:59:59.999999', '3453'),
       (3, 'XY-BBB', '2024-03-01 12:00:00', '3453 '), (4, 'XY-BBB', '2024-03-01 12:00:00', NULL),
       (5, 'XY-CCC', '2024-03-01 12:00:00', 'it''s'), (9000000000000000000, NULL, NULL, '3453')""",
    "CREATE VIEW bare_reports AS SELECT aircraftregistration, starttime, subsystem FROM reports",
    "CREATE TABLE no_kpis AS SELECT * FROM kpis WITH NO DATA",
    "CREATE TABLE no_reports AS SELECT * FROM reports WITH NO DATA",
    """CREATE VIEW stamped_reports AS
       SELECT reports.*, CURRENT_TIMESTAMP AS recorded_at FROM reports""",
    """CREATE VIEW corrected_kpis AS
       SELECT timeid, aircraftid, 4 * flighthours AS flighthours, flightcycles, delayedminutes
       FROM kpis""",
    """CREATE TABLE crowded (interruption_id BIGINT, starttime TIMESTAMP, aircraftid VARCHAR(20),
                             timeid DATE DEFAULT '2024-03-01', flighthours INT, flightcycles INT,
                             delayedminutes INT)""",
    "INSERT INTO crowded (interruption_id, starttime, aircraftid) VALUES"
    " (9000000000000000000, '1900-01-01 00:00:00', NULL), (NULL, NULL, 'it''s'), "
    + ", ".join(f"({n * n}, '2024-03-01 10:{n:02}:00', 'XY-{n}')" for n in range(58)),
    "CREATE VIEW bare_crowded AS SELECT starttime FROM crowded",
]


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    jdbc_url = f"jdbc:derby:memory:db{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        f"{jdbc_url};create=true"
    )
    for statement in SETUP_STATEMENTS:
        connection.createStatement().execute(statement)
    connection.close()
    return jdbc_url


def test_validation_checks_reports_from_all_subsystems(url, golden, store):
    command = f"validate --data {golden.folder} --interruptions {url}#stamped_reports --rows 0"
    options = f"--jdbc-slices 2 --jdbc-option fetchsize=2 --output {store.folder.root}"
    assert main(f"{command} {options}".split()) == 0
    report_df = store.read(Table("validation_report")).where(
        "check_name = 'incomplete_event'"
    )
    assert to_sorted_tuples(report_df.select("n_checked", "n_failed")) == [(6, 2)]
