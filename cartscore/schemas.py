"""Explicit schemas for the input tables, and column names shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMER_KEY = "customer_unique_id"
LABEL_COL = "propenso_credito"

# The twelve behavioural measures of a profile, in model input order.
MEASURES = (
    "total_ordenes",
    "ticket_promedio_historico",
    "ticket_maximo",
    "cuotas_maximas_historico",
    "uso_credito_historico",
    "score_promedio_historico",
    "reviews_negativas",
    "dias_entrega_promedio",
    "retrasos_promedio",
    "categorias_exploradas",
    "antiguedad_dias",
    "dias_desde_ultima_compra",
)

# The five features derived from the measures; they follow the measures in the model input.
DERIVED_FEATURES = (
    "ratio_flete_ticket",
    "frecuencia_compra",
    "score_comportamiento",
    "es_recurrente",
    "alto_valor",
)

FEATURES = MEASURES + DERIVED_FEATURES

# The five order timestamp columns, stored as strings in the export.
ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampNTZType()
_VECTOR = ArrayType(FloatType())
_MATRIX = ArrayType(_VECTOR)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_TABLE_SCHEMAS = {
    "shop_customers": _struct(
        customer_id=_STRING,
        customer_unique_id=_STRING,
        customer_zip_code_prefix=_LONG,
        customer_city=_STRING,
        customer_state=_STRING,
    ),
    "shop_orders": _struct(
        order_id=_STRING,
        customer_id=_STRING,
        order_status=_STRING,
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, _STRING),
    ),
    "order_items": _struct(
        order_id=_STRING,
        order_item_id=_INT,
        product_id=_STRING,
        seller_id=_STRING,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "order_payments": _struct(
        order_id=_STRING,
        payment_sequential=_INT,
        payment_type=_STRING,
        payment_installments=_INT,
        payment_value=_DOUBLE,
    ),
    "order_reviews": _struct(
        review_id=_STRING,
        order_id=_STRING,
        review_score=_STRING,
        review_comment_title=_STRING,
        review_comment_message=_STRING,
        review_creation_date=_STRING,
        review_answer_timestamp=_STRING,
    ),
    "products": _struct(
        product_id=_STRING,
        product_category_name=_STRING,
        product_photos_qty=_INT,
        product_weight_g=_INT,
    ),
    "sellers": _struct(
        seller_id=_STRING,
        seller_zip_code_prefix=_LONG,
        seller_city=_STRING,
        seller_state=_STRING,
    ),
    "geolocation": _struct(
        geolocation_zip_code_prefix=_LONG,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_city=_STRING,
        geolocation_state=_STRING,
    ),
    "category_translation": _struct(
        product_category_name=_STRING,
        product_category_name_english=_STRING,
    ),
}

PROFILE_SCHEMA = _struct(
    customer_unique_id=_STRING,
    total_ordenes=_LONG,
    ticket_promedio_historico=_DOUBLE,
    ticket_maximo=_DOUBLE,
    cuotas_maximas_historico=_DOUBLE,
    uso_credito_historico=_DOUBLE,
    score_promedio_historico=_DOUBLE,
    reviews_negativas=_DOUBLE,
    dias_entrega_promedio=_DOUBLE,
    retrasos_promedio=_DOUBLE,
    categorias_exploradas=_DOUBLE,
    region=_STRING,
    primera_compra=_TIMESTAMP,
    ultima_compra=_TIMESTAMP,
    antiguedad_dias=_INT,
    dias_desde_ultima_compra=_INT,
    propenso_credito=_INT,
)

SCORE_SCHEMA = _struct(
    customer_unique_id=_STRING,
    probabilidad=_DOUBLE,
    score_credito=_INT,
    segmento=_STRING,
    motivo=_STRING,
    region=_STRING,
    total_ordenes=_LONG,
    ticket_maximo=_DOUBLE,
    uso_credito_historico=_DOUBLE,
)

REQUEST_SCHEMA = _struct(request_id=_LONG, sent_at=_TIMESTAMP, body=_STRING)

PARSED_REQUEST_SCHEMA = _struct(
    status=_STRING,
    bad_field=_STRING,
    customer_unique_id=_STRING,
    total_ordenes=_LONG,
    **dict.fromkeys(MEASURES[1:], _DOUBLE),
    region=_STRING,
    defaulted=_INT,
)

RESPONSE_SCHEMA = StructType([REQUEST_SCHEMA["request_id"], *SCORE_SCHEMA])

CHECKPOINT_SCHEMA = _struct(
    epoch_no=_LONG,
    feature_names=ArrayType(_STRING),
    scaler_mean=ArrayType(_DOUBLE),
    scaler_scale=ArrayType(_DOUBLE),
    region_names=ArrayType(_STRING),
    region_embedding=_MATRIX,
    hidden_layers=ArrayType(
        _struct(
            weight=_MATRIX,
            bias=_VECTOR,
            norm_mean=_VECTOR,
            norm_var=_VECTOR,
            norm_gamma=_VECTOR,
            norm_beta=_VECTOR,
        )
    ),
    output_weight=_VECTOR,
    output_bias=FloatType(),
)

TABLE_SCHEMAS = {
    **RAW_TABLE_SCHEMAS,
    "stored_profiles": PROFILE_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "model_checkpoints": CHECKPOINT_SCHEMA,
}
