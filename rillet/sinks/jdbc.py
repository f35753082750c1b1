"""Relational tables over JDBC, appended once per micro-batch.

Spark's JDBC writer commits each partition on its own, so a retried batch can
append rows twice.  Here a batch is written in parallel to a staging table
that a retry simply replaces; then one transaction on the driver moves it into
the target table and records the batch id, and skips both when the id is
already recorded.  A failed write raises, failing the batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame


def jdbc_properties(user: str | None = None, password: str | None = None, driver: str | None = None,
                    batch_size: int = 1000) -> dict[str, str]:
    props = {"batchsize": str(batch_size)}
    if user:
        props["user"] = user
    if password:
        props["password"] = password
    if driver:
        props["driver"] = driver
    return props


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Plain parallel append, in batches of ``properties['batchsize']`` rows."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def append_batch_once(df: DataFrame, url: str, table: str, batch_id: str, properties: dict[str, str],
                      marks_table: str | None = None) -> bool:
    """Append ``df`` to ``table`` exactly once for ``batch_id``.

    Returns False when the batch was already committed.  The marks table
    (``<table>_batches`` by default, one ``batch_id`` column) must exist.
    """
    marks = marks_table or f"{table}_batches"
    stage = f"{table}_stage_{hashlib.sha1(f'{table}/{batch_id}'.encode()).hexdigest()[:12]}"
    df.write.jdbc(url, stage, mode="overwrite", properties=properties)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        check = conn.prepareStatement(f"SELECT COUNT(*) FROM {marks} WHERE batch_id = ?")
        check.setString(1, batch_id)
        rs = check.executeQuery()
        rs.next()
        done = rs.getLong(1) > 0
        if not done:
            conn.createStatement().executeUpdate(f"INSERT INTO {table} SELECT * FROM {stage}")
            mark = conn.prepareStatement(f"INSERT INTO {marks} (batch_id) VALUES (?)")
            mark.setString(1, batch_id)
            mark.executeUpdate()
        conn.createStatement().executeUpdate(f"DROP TABLE {stage}")
        conn.commit()
        return not done
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def batch_appender(url: str, table: str, properties: dict[str, str], query_name: str):
    """A ``foreachBatch`` function appending each micro-batch once."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        append_batch_once(batch, url, table, f"{query_name}:{epoch_id}", properties)

    return write
