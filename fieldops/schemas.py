"""Declared schemas of the warehouse sources and of the stored tables.

Sources are read with these schemas and rejected when a column is missing or has another
type.  The stored tables are fixed: the worklist snapshot and the comment log are
partitioned by ``snapshot_date``.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """Nullable fields from ``"name TYPE, name TYPE, ..."`` (usable before a session exists)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SERVICE_ORDER_COLUMNS = (
    "so STRING, numero_protocolo STRING, tecnico STRING, empresa STRING, descricao STRING, "
    "status_os STRING, descricao_regiao STRING, cidade STRING, data_agendamento TIMESTAMP_NTZ, "
    "data_abertura_os TIMESTAMP_NTZ, data_finalizacao_os TIMESTAMP_NTZ"
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "service_orders": _struct(SERVICE_ORDER_COLUMNS),
    "order_changes": _struct("change_id BIGINT, observed_at TIMESTAMP, " + SERVICE_ORDER_COLUMNS),
    "tickets": _struct(
        "numero_protocolo STRING, id_cliente_contrato BIGINT, adminversion INT, "
        "primeiro_procedimento STRING"
    ),
    "subscriber_plans": _struct(
        "id_planos_usuarios BIGINT, id_adm BIGINT, login STRING, recente INT, "
        "status_plano_usuario STRING, ultima_atualizacao TIMESTAMP_NTZ, id_cto BIGINT, "
        "cto_latitude DOUBLE, cto_longitude DOUBLE, dslam_projeto STRING, hostname STRING, "
        "primaria STRING, caixa DOUBLE"
    ),
    "prospect_plans": _struct(
        "id_prospeccao_plano BIGINT, cto_id BIGINT, latitude_cto DOUBLE, longitude_cto DOUBLE"
    ),
    "prospect_accounts": _struct("id_prospeccao_plano BIGINT, id_adm BIGINT"),
    "annotations": _struct(
        "seq BIGINT, event_ts TIMESTAMP, ordem_servico STRING, comentario STRING, "
        "analisado BOOLEAN, usuario STRING"
    ),
    "signal_responses": _struct(
        "login STRING, http_status INT, body STRING, fetched_at TIMESTAMP"
    ),
    "city_regions": _struct("cidade STRING, regional STRING"),
    "service_categories": _struct("descricao STRING, categoria STRING"),
}

# Columns shared by both customer-system branches after they are aligned.
BRANCH_COLUMNS = (
    "so", "numero_protocolo", "id_cliente_contrato", "tecnico", "empresa", "descricao",
    "status_os", "descricao_regiao", "cidade", "id_cto", "cto_latitude", "cto_longitude",
    "data_agendamento", "data_abertura_os", "hora_abertura_os", "data_finalizacao_os",
    "adminversion", "login",
)

# The 25 columns of the repair worklist, in output order.
WORKLIST_COLUMNS = (
    "so", "numero_protocolo", "id_planos_usuarios", "contrato", "tecnico", "empresa", "causa",
    "cidade", "descricao_regiao", "status_os", "cto_latitude", "cto_longitude",
    "data_agendamento", "data_abertura_os", "hora_abertura_os", "data_finalizacao_os",
    "adminversion", "final_login", "final_login_2", "Regional", "descricao_os",
    "dslam_projeto", "hostname", "primaria", "caixa",
)

ANNOTATION_COLUMNS = ("analisado", "comentario", "usuario")

# Stored worklist: the worklist with integer-text codes, the analyst-owned annotation and the
# snapshot day.  Keyed by (snapshot_date, so).
STORED_WORKLIST_SCHEMA = _struct(
    "so STRING, numero_protocolo STRING, id_planos_usuarios BIGINT, contrato BIGINT, "
    "tecnico STRING, empresa STRING, causa STRING, cidade STRING, descricao_regiao STRING, "
    "status_os STRING, cto_latitude DOUBLE, cto_longitude DOUBLE, "
    "data_agendamento TIMESTAMP_NTZ, data_abertura_os DATE, hora_abertura_os STRING, "
    "data_finalizacao_os TIMESTAMP_NTZ, adminversion INT, final_login STRING, "
    "final_login_2 STRING, Regional STRING, descricao_os STRING, dslam_projeto STRING, "
    "hostname STRING, primaria STRING, caixa STRING, analisado BOOLEAN, comentario STRING, "
    "usuario STRING, snapshot_date DATE"
)

SOURCE_OWNED_COLUMNS = tuple(
    f.name for f in STORED_WORKLIST_SCHEMA.fields
    if f.name not in ANNOTATION_COLUMNS and f.name not in ("so", "snapshot_date")
)

# Append-only comment log, one row per analyst edit.  ``id`` is the edit's sequence number.
COMMENT_LOG_SCHEMA = _struct(
    "id BIGINT, ordem_servico STRING, comentario STRING, usuario STRING, "
    "data_comentario TIMESTAMP, snapshot_date DATE"
)

# Change feed published after edits are committed.
FEED_SCHEMA = _struct(
    "seq BIGINT, ordem_servico STRING, comment STRING, analisado BOOLEAN, usuario STRING, "
    "snapshot_date DATE"
)

# Registry of opened days: a day can be opened yet hold no worklist rows.
DAYS_SCHEMA = _struct("opened BOOLEAN, snapshot_date DATE")

# Version marks of the order-change stream: the change that produced each stored row.
CHANGE_MARK_SCHEMA = _struct("so STRING, change_id BIGINT, snapshot_date DATE")
