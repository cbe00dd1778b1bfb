"""Fixed schemas of the lakehouse layers. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# A raw article as delivered in JSON. Undeclared fields are dropped, missing
# ones are NULL, and every field is nullable.
ARTICLE = T.StructType(
    [
        T.StructField("source", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

ARTICLE_FIELDS = [f.name for f in ARTICLE.fields]

# Bronze: one row per delivery, stamped with its micro-batch time.
BRONZE = T.StructType(ARTICLE.fields + [T.StructField("ingestion_tms", T.TimestampType())])

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

# What ingestion reads of a saved search response.
SEARCH_RESPONSE = T.StructType(
    [T.StructField("requested_at", T.TimestampType()), T.StructField("articles", T.ArrayType(ARTICLE))]
)

# Silver: one row per article key (plus every keyless delivery), enriched.
SILVER = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("sentiment_score", T.FloatType()),
        T.StructField("sentiment_label", T.StringType()),
        T.StructField("latency_seconds", T.LongType()),
        T.StructField("published_hour", T.IntegerType()),
        T.StructField("published_day_of_week", T.IntegerType()),
        T.StructField("char_count", T.IntegerType()),
        T.StructField("complexity_level", T.StringType()),
        T.StructField("top_keywords", T.ArrayType(T.StringType())),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Gold dashboard detail table: Silver columns renamed, in output order.
DASHBOARD_RENAMES = [
    ("title", "artigo_titulo"),
    ("description", "artigo_descricao"),
    ("url", "link_original"),
    ("content", "artigo_conteudo_bruto"),
    ("source_name", "fonte_nome"),
    ("author", "autor"),
    ("published_at", "data_publicacao"),
    ("published_hour", "hora_publicacao"),
    ("published_day_of_week", "dia_da_semana_cod"),
    ("sentiment_label", "sentimento_rotulo"),
    ("sentiment_score", "sentimento_score"),
    ("top_keywords", "palavras_chave_top5"),
    ("complexity_level", "tamanho_nivel"),
    ("char_count", "tamanho_chars"),
    ("latency_seconds", "atraso_ingestao_seg"),
]
