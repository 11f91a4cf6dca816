"""Dataset schemas, defined as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

MESSAGE_SCHEMA: Columns = {
    "msg_partition": "BIGINT",
    "msg_offset": "BIGINT",
    "timestamp": "TIMESTAMP",
    "value": "BINARY",
}

# One station record in a snapshot. Field names match the station API.
STATION_RECORD_SCHEMA: Columns = {
    "stationcode": "STRING",
    "name": "STRING",
    "is_installed": "STRING",
    "capacity": "INT",
    "numdocksavailable": "INT",
    "numbikesavailable": "INT",
    "mechanical": "INT",
    "ebike": "INT",
    "is_renting": "STRING",
    "is_returning": "STRING",
    "duedate": "STRING",
    "coordonnees_geo": "STRUCT<lon: DOUBLE, lat: DOUBLE>",
    "nom_arrondissement_communes": "STRING",
    "code_insee_commune": "STRING",
}

# One lake row: a flattened station record with its message's network size and timestamp.
READING_SCHEMA: Columns = {
    "total_count": "INT",
    "stationcode": "STRING",
    "name": "STRING",
    "is_installed": "STRING",
    "capacity": "INT",
    "numdocksavailable": "INT",
    "numbikesavailable": "INT",
    "mechanical": "INT",
    "ebike": "INT",
    "is_renting": "STRING",
    "is_returning": "STRING",
    "duedate": "STRING",
    "longitude": "DOUBLE",
    "latitude": "DOUBLE",
    "nom_arrondissement_communes": "STRING",
    "code_insee_commune": "STRING",
    "timestamp": "TIMESTAMP",
}

WAREHOUSE_READING_SCHEMA: Columns = {
    name: "BIGINT" if data_type == "INT" else data_type
    for name, data_type in READING_SCHEMA.items()
}

API_RESPONSE_SCHEMA: Columns = {
    "response_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
    "body": "STRING",
}

NOTIFICATION_SCHEMA: Columns = {
    "notification_id": "BIGINT",
    "publish_time": "TIMESTAMP",
    "event_type": "STRING",
    "data": "STRING",
}

# The chart CSV columns that follow the exporter's row number, in file order.
CHART_ATTRIBUTES_SCHEMA: Columns = {
    "title": "STRING",
    "rank": "INT",
    "artist": "STRING",
    "url": "STRING",
    "region": "STRING",
    "chart": "STRING",
    "trend": "STRING",
    "streams": "INT",
    "track_id": "STRING",
    "album": "STRING",
    "popularity": "INT",
    "duration_ms": "INT",
    "explicit": "BOOLEAN",
    "release_date": "DATE",
    "available_markets": "STRING",
    "af_danceability": "FLOAT",
    "af_energy": "FLOAT",
    "af_key": "INT",
    "af_loudness": "FLOAT",
    "af_mode": "INT",
    "af_speechiness": "FLOAT",
    "af_acousticness": "FLOAT",
    "af_instrumentalness": "FLOAT",
    "af_liveness": "FLOAT",
    "af_valence": "FLOAT",
    "af_tempo": "FLOAT",
    "af_time_signature": "INT",
}

CHART_FILE_SCHEMA: Columns = {"_c0": "INT", **CHART_ATTRIBUTES_SCHEMA}

CHART_ENTRY_SCHEMA: Columns = {"entry_id": "BIGINT", **CHART_ATTRIBUTES_SCHEMA}

FILE_LINE_SCHEMA: Columns = {
    "file_name": "STRING",
    "line_no": "BIGINT",
    "line": "STRING",
}

SHOP_USER_SCHEMA: Columns = {
    "uid": "BIGINT",
    "login": "STRING",
    "email": "STRING",
    "user_state": "STRING",
}

SHOP_ORDER_SCHEMA: Columns = {
    "transaction_id": "BIGINT",
    "quantity": "BIGINT",
    "users_id": "BIGINT",
    "amount": "DOUBLE",
    "state": "STRING",
    "items": "STRING",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def to_struct_ddl(columns: Columns) -> str:
    """Format the columns as a DDL ``STRUCT`` type."""
    return f"STRUCT<{to_ddl(columns)}>"
