"""Streams equal the same input applied as one batch, across batch sizes and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldops.plans import annotations as notes
from fieldops.plans.refresh import refresh_day
from fieldops.schemas import SOURCE_SCHEMAS
from fieldops.sources.store import SnapshotStore
from fieldops.streaming import merge_changes, start_annotation_feed, start_refresh_stream
from tests.builders import sources, table

RUN = dt.date(2024, 1, 15)
SUFFIX = ".1@example.com"
UTC = dt.timezone.utc
OPEN = dt.datetime(2024, 1, 15, 9, 0)


def _arrow_type(spark_type):
    name = spark_type.simpleString()
    return {
        "bigint": pa.int64(), "string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(),
        "timestamp": pa.timestamp("us", tz="UTC"), "timestamp_ntz": pa.timestamp("us"),
    }[name]


def write_file(folder, name, table_name, rows):
    schema = SOURCE_SCHEMAS[table_name]
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    data = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    pq.write_table(pa.Table.from_pydict(data, schema=arrow), os.path.join(folder, name))


def change(cid, so, observed, **kw):
    row = {"change_id": cid, "observed_at": observed, "so": so, "numero_protocolo": "P" + so,
           "descricao": "Manutenção / Suporte", "status_os": "Aberto", "tecnico": f"t{cid}",
           "data_abertura_os": OPEN}
    row.update(kw)
    return row


CHANGES = [
    [change(1, "A", dt.datetime(2024, 1, 15, 10, tzinfo=UTC)),
     change(2, "A", dt.datetime(2024, 1, 15, 11, tzinfo=UTC))],
    [change(3, "A", dt.datetime(2024, 1, 15, 12, tzinfo=UTC), status_os="Cancelado"),
     change(4, "B", dt.datetime(2024, 1, 16, 1, tzinfo=UTC))],
    [change(5, "B", dt.datetime(2024, 1, 15, 20, tzinfo=UTC)),
     change(7, "C", dt.datetime(2024, 1, 15, 8, tzinfo=UTC))],
    [change(5, "B", dt.datetime(2024, 1, 15, 20, tzinfo=UTC)),
     change(6, "C", dt.datetime(2024, 1, 15, 9, tzinfo=UTC))],
]


def dimensions(spark):
    sos = ["A", "B", "C"]
    return sources(
        spark,
        tickets=[{"numero_protocolo": "P" + so, "id_cliente_contrato": i, "adminversion": 3}
                 for i, so in enumerate(sos)],
        subscriber_plans=[{"id_planos_usuarios": i, "id_adm": i, "login": f"u{i}", "recente": 1,
                           "primaria": "01", "caixa": 2.0} for i in range(len(sos))],
    )


def snapshot(store):
    return sorted(tuple(r) for r in store.worklist().collect())


def run_stream(spark, folder, store, checkpoint, dims):
    query = start_refresh_stream(spark, folder, lambda: dims, store, checkpoint, SUFFIX, max_files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None


def test_refresh_stream_equals_one_batch_and_survives_restart(spark, tmp_path):
    dims = dimensions(spark)
    folder = tmp_path / "changes"
    folder.mkdir()
    for i, rows in enumerate(CHANGES[:2]):
        write_file(str(folder), f"part-{i}.parquet", "order_changes", rows)
    store = SnapshotStore(spark, str(tmp_path / "streamed"))
    checkpoint = str(tmp_path / "checkpoint")
    run_stream(spark, str(folder), store, checkpoint, dims)
    for i, rows in enumerate(CHANGES[2:], start=2):
        write_file(str(folder), f"part-{i}.parquet", "order_changes", rows)
    run_stream(spark, str(folder), store, checkpoint, dims)
    run_stream(spark, str(folder), store, checkpoint, dims)

    batch_store = SnapshotStore(spark, str(tmp_path / "batch"))
    everything = table(spark, "order_changes", [r for rows in CHANGES for r in rows])
    merge_changes(everything, dims, batch_store, SUFFIX)
    assert snapshot(store) == snapshot(batch_store)

    rows = {r.so: r for r in store.worklist().collect()}
    assert set(rows) == {"A", "B", "C"}
    assert rows["A"].tecnico == "t2" and rows["A"].status_os == "Aberto"
    assert rows["B"].tecnico == "t5"
    assert rows["C"].tecnico == "t7"
    assert {r.snapshot_date for r in rows.values()} == {RUN}


def edit(seq, so, comment, minute=0):
    return {"seq": seq, "event_ts": dt.datetime(2024, 1, 15, 12, minute, tzinfo=UTC),
            "ordem_servico": so, "comentario": comment, "analisado": seq % 2 == 0, "usuario": "ana"}


EDITS = [
    [edit(1, "A", "one"), edit(2, "B", None, 1)],
    [edit(2, "B", None, 1), edit(3, "A", "three", 2)],
    [edit(4, "ZZ", "unknown order", 3), edit(5, None, "no order", 4)],
]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_annotation_feed_matches_batch_annotate(spark, tmp_path, files_per_batch):
    orders = [{"so": so, "numero_protocolo": "P" + so, "descricao": "Manutenção / Suporte",
               "status_os": "Aberto", "data_abertura_os": OPEN} for so in ("A", "B", "C")]
    dims = dimensions(spark)
    src = sources(spark, service_orders=orders, tickets=[r.asDict() for r in dims.tickets.collect()],
                  subscriber_plans=[r.asDict() for r in dims.subscriber_plans.collect()])
    folder = tmp_path / "edits"
    folder.mkdir()
    for i, rows in enumerate(EDITS):
        write_file(str(folder), f"part-{i}.parquet", "annotations", rows)
    streamed = SnapshotStore(spark, str(tmp_path / "streamed"))
    batch = SnapshotStore(spark, str(tmp_path / "batch"))
    refresh_day(src, streamed, RUN, SUFFIX)
    refresh_day(src, batch, RUN, SUFFIX)
    checkpoint = str(tmp_path / "checkpoint")
    for _ in range(2):
        query = start_annotation_feed(spark, str(folder), streamed, checkpoint,
                                      max_files_per_trigger=files_per_batch)
        query.awaitTermination()
        assert query.exception() is None
    notes.annotate(batch, table(spark, "annotations", [r for rows in EDITS for r in rows]))
    assert snapshot(streamed) == snapshot(batch)
    feed = sorted(tuple(r) for r in streamed.feed().collect())
    assert [f[0] for f in feed] == [1, 2, 3, 4, 5]
    assert feed[1] == (2, "B", None, True, "ana")
    assert streamed.comment_log().count() == 5


def test_feed_is_readable_as_a_stream(spark, tmp_path):
    from fieldops.streaming.annotation_feed import read_feed_stream

    store = SnapshotStore(spark, str(tmp_path / "store"))
    folder = tmp_path / "edits"
    folder.mkdir()
    write_file(str(folder), "part-0.parquet", "annotations", EDITS[0] + EDITS[1])
    query = start_annotation_feed(spark, str(folder), store, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    consumer = (
        read_feed_stream(spark, store).writeStream.format("memory").queryName("feed_consumer")
        .option("checkpointLocation", str(tmp_path / "consumer"))
        .trigger(availableNow=True).start()
    )
    consumer.awaitTermination()
    seen = sorted(r.seq for r in spark.table("feed_consumer").collect())
    assert seen == [1, 2, 3]


def test_older_edits_delivered_again_change_nothing(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    refresh_day(dimensions(spark), store, RUN, SUFFIX)
    schema = store.worklist().schema
    so = "A"
    row = dict.fromkeys(schema.names) | {"so": so, "snapshot_date": RUN}
    store.write_day(spark.createDataFrame([row], schema))
    made = dt.datetime(2024, 1, 15, 12, tzinfo=UTC)
    edit = lambda seq, text: {"seq": seq, "event_ts": made, "ordem_servico": so, "comentario": text, "analisado": True, "usuario": "ana"}
    old, new = table(spark, "annotations", [edit(1, "old")]), table(spark, "annotations", [edit(2, "new")])
    for batch in (old, new, old):
        notes.annotate(store, batch)
    assert [r.comentario for r in store.read_day(RUN).collect()] == ["new"]


def test_stream_jobs_read_tables_of_several_files(spark, data_root, tmp_path):
    from fieldops import jobs

    source = os.path.join(data_root, "sf0.001")
    split = tmp_path / "split"
    split.mkdir()
    for name in os.listdir(source):
        if name not in ("order_changes.parquet", "annotations.parquet"):
            os.symlink(os.path.join(source, name), split / name)
    jobs.read_table(spark, source, "order_changes").repartition(2).write.parquet(str(split / "order_changes.parquet"))
    jobs.read_table(spark, source, "annotations").repartition(2).write.parquet(str(split / "annotations.parquet"))
    rows = sorted(r.so for r in jobs.stream_refresh(spark, source).collect())
    assert rows and rows == sorted(r.so for r in jobs.stream_refresh(spark, str(split)).collect())
    edits = sorted(r.seq for r in jobs.stream_annotation_feed(spark, source).collect())
    assert edits and edits == sorted(r.seq for r in jobs.stream_annotation_feed(spark, str(split)).collect())
