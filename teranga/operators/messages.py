"""Decoding and validation of landed payment and exchange-rate messages.

All keys of a message are read as text at once, and Spark's VARIANT type is asked
where text doesn't tell the distinctions that the stored tables need: an absent key versus an explicit JSON null, and a JSON number versus a
quoted number.  Every check is a Column expression, so a bad message yields a
``reasons`` array instead of stopping the job.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teranga import schemas
from teranga.functions.expressions import fits_decimal, parse_iso_timestamp

# The ten keys of a payment message, in message order.
PAYMENT_KEYS = (
    "transaction_id",
    "montant",
    "devise",
    "methode_paiement",
    "numero_telephone",
    "pays",
    "timestamp_transaction",
    "statut",
    "client_id",
    "produit_id",
)
# Keys a payment message must carry to be stored.
REQUIRED_PAYMENT_KEYS = ("transaction_id", "montant", "devise", "methode_paiement", "timestamp_transaction", "statut")
PAYMENT_TEXT_KEYS = tuple(k for k in PAYMENT_KEYS if k != "montant")

# Keys of a rate message and the values used when a key is absent
# (the collection time defaults to the message's arrival time).
RATE_TEXT_DEFAULTS = {"devise_source": "XOF", "devise_cible": "USD", "source": "Kafka"}

# A rate sent as text must be a plain decimal number.
PLAIN_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"
NUMERIC_VARIANT_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Wide enough to hold any amount that could fit the stored column, exactly.
EXACT_NUMBER = "decimal(38,18)"

# Text that a JSON number, true, false, array or object could have as well as a string ('"Infinity"' is a huge number).
NOT_SURELY_TEXT_PATTERN = r"^(-?[0-9][-+.0-9eE]*$|true$|false$|[\[{\"])"

# Spark's JSON reader takes these by default, though they aren't JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

MESSAGE_META = ("kafka_partition", "kafka_offset", "kafka_ts", "msg_key")


def distinct_messages(landed: DataFrame) -> DataFrame:
    """One row per message.

    Landing copies share ``(kafka_partition, kafka_offset)`` and are equal in
    every column, so a whole-row ``distinct`` removes them.  It plans as a
    hash aggregate with map-side combining, where keeping the first row per
    key would need a sort-based aggregate over the message text.
    """
    return landed.distinct()


def _parse_object(msgs: DataFrame, keys: tuple[str, ...], number: str | None = None) -> DataFrame:
    """Parse ``msg_value`` and type each of ``keys``; the one that ``number`` names may be a number.

    Spark's JSON readers stop at the end of the first value and ignore what
    follows, so a value only counts as an object when ``[value,0]`` is an
    array of exactly two elements and ``[value]`` one of exactly one: text after
    the object breaks one of these arrays or changes its length.  Truncated text
    fails the parse itself; of a repeated key, the last value counts.  Adds
    ``_fields`` (the text of every key's value, or the number as a variant),
    ``_v`` (the whole parsed value where it is needed), ``parsed`` (true for a JSON object) and
    ``_t_<key>``, the key's type name ('STRING', 'DECIMAL(9,2)', 'VOID' for
    null, NULL when absent).

    Reading all keys as text takes far less time than asking a parsed value for
    each.  Only a message with a key whose text doesn't tell its type is
    parsed as a whole: one without text, or with text that could be a number, for example.

    ``parsed`` and the types come out of a one-row ``inline`` generator.  Its
    outputs are new attributes, so a later filter on validity or on a decoded
    field stays above it; pushed below, the optimizer would substitute the
    parse into every reference of the filter and parse each message many
    times over.  A generator works out an expression again at each place where
    it stands, so the test for an object comes in a column of its own before.
    """
    msgs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    message = F.col("msg_value")
    fields = T.StructType([T.StructField(k, T.VariantType() if k == number else T.StringType()) for k in keys])
    read = F.from_json(F.concat(F.lit("["), message, F.lit("]")), T.ArrayType(fields), STRICT_JSON)
    # Valid JSON whose first character is '{' is an object. If the first '}' is
    # the last character, nothing follows the object.
    nothing_after = (F.json_array_length(F.concat(F.lit("["), message, F.lit("]"))) == 1) & (
        (F.instr(message, "}") == F.length(message)) | (F.json_array_length(F.concat(F.lit("["), message, F.lit(",0]"))) == 2)
    )
    is_object = F.coalesce(F.col("_read").isNotNull() & (message.startswith("{") | message.rlike(r"^\s*\{")) & nothing_after, F.lit(False))
    texts = [k for k in keys if k != number]
    with_fields = msgs.withColumn("_read", read).select(*msgs.columns, is_object.alias("_object"), F.get("_read", F.lit(0)).alias("_fields"))
    sure = {k: F.when(~F.col(f"_fields.{k}").rlike(NOT_SURELY_TEXT_PATTERN), F.lit("STRING")).alias(f"_sure_{k}") for k in texts}
    unsure = F.greatest(*[F.col(f"_sure_{k}").isNull() for k in texts], F.lit(False))
    checked = with_fields.select("*", *sure.values()).withColumn("_v", F.when(F.col("_object") & unsure, F.try_parse_json(message)))
    asked = {k: F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{k}", "variant")) for k in texts}
    names = {k: F.coalesce(F.col(f"_sure_{k}"), asked[k]) if k in asked else F.schema_of_variant(F.col(f"_fields.{k}")) for k in keys}
    types = [F.when(F.col("_object"), names[k]).alias(f"_t_{k}") for k in keys]
    return checked.select(*msgs.columns, "_fields", "_v", F.inline(F.array(F.struct(F.col("_object").alias("parsed"), *types))))


def _value(number: str, type_name: str) -> Column:
    return F.try_variant_get(F.col(f"_fields.{number}"), "$", type_name)


def _text(key: str) -> Column:
    """The key's JSON string exactly; NULL for an absent key, JSON null or a non-string value."""
    return F.when(F.col(f"_t_{key}") == "STRING", F.col(f"_fields.{key}"))


def _is_number(key: str) -> Column:
    return F.coalesce(F.col(f"_t_{key}").rlike(NUMERIC_VARIANT_PATTERN), F.lit(False))


def decode_payment_fields(msgs: DataFrame) -> DataFrame:
    """Decode payment messages, keeping the internal columns validation needs.

    Adds ``parsed``, ``present_keys``, the ten payment fields (text exactly as
    sent, ``montant`` as a double, ``timestamp_transaction`` as text) and
    ``_montant_exact``, the JSON number as an exact decimal.
    """
    df = _parse_object(msgs, PAYMENT_KEYS, "montant")
    present = F.array_compact(F.array(*[F.when(F.col(f"_t_{k}").isNotNull(), F.lit(k)) for k in sorted(PAYMENT_KEYS)]))
    fields = {k: _text(k) for k in PAYMENT_TEXT_KEYS}
    fields["montant"] = F.when(_is_number("montant"), _value("montant", "double"))
    return df.select(
        *MESSAGE_META,
        "msg_value",
        "parsed",
        F.when(F.col("parsed"), present).otherwise(F.array().cast("array<string>")).alias("present_keys"),
        *[fields[k].alias(k) for k in PAYMENT_KEYS],
        F.when(_is_number("montant"), _value("montant", EXACT_NUMBER)).alias("_montant_exact"),
        *[F.col(f"_t_{k}") for k in PAYMENT_KEYS],
    )


def decode_text_keys(msgs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The messages with ``parsed`` and some text fields of the value, decoded like payments but without the other keys."""
    typed = _parse_object(msgs, keys)
    return typed.select(*msgs.columns, "parsed", *[_text(k).alias(k) for k in keys])


def decode_payment_messages(landed: DataFrame) -> DataFrame:
    """Decode every distinct landed payment message into payment fields.

    One row per ``(kafka_partition, kafka_offset)``.  ``parsed`` tells whether
    the value is a JSON object; ``present_keys`` lists (sorted) which payment
    keys it holds, NULL-valued ones included.  Text fields keep the JSON string
    exactly; a JSON null, an absent key or a non-string value gives NULL.
    ``montant`` is a JSON number as a double (a quoted number gives NULL) and
    ``timestamp_transaction`` stays text.
    """
    decoded = decode_payment_fields(distinct_messages(landed))
    return decoded.select(*MESSAGE_META, "parsed", "present_keys", *PAYMENT_KEYS)


def payment_rejection_reasons(decoded: DataFrame) -> Column:
    """One code per failed constraint of the payment table, empty when the message can be stored."""
    checks: list[tuple[Column, str]] = []
    for key in REQUIRED_PAYMENT_KEYS:
        checks.append((F.col(f"_t_{key}").isNull(), f"missing_{key}"))
    for key in ("transaction_id", "methode_paiement"):
        checks.append((F.col(f"_t_{key}").isNotNull() & F.col(key).isNull(), f"{key}_not_text"))
    rounded = F.round(F.col("_montant_exact"), 2)
    checks.append((F.col("_t_montant").isNotNull() & ~_is_number("montant"), "montant_not_number"))
    checks.append((_is_number("montant") & ~F.coalesce(fits_decimal(rounded, 15, 2), F.lit(False)), "montant_out_of_range"))
    ts_ok = parse_iso_timestamp(F.col("timestamp_transaction")).isNotNull()
    checks.append((F.col("_t_timestamp_transaction").isNotNull() & ~ts_ok, "bad_timestamp_transaction"))
    for key, limit in schemas.PAYMENT_TEXT_LIMITS.items():
        checks.append((F.coalesce(F.length(key) > limit, F.lit(False)), f"{key}_too_long"))
    per_check = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))
    # Most messages pass every check, and need no list put together.
    failed = reduce(or_, [cond for cond, _ in checks])
    listed = F.when(failed, per_check).otherwise(F.array().cast("array<string>"))
    return F.when(F.col("parsed"), listed).otherwise(F.array(F.lit("not_json_object")))


def judge_payments(msgs: DataFrame) -> DataFrame:
    """Decode and judge payment messages as given (no deduplication); internal columns kept."""
    decoded = decode_payment_fields(msgs)
    judged = decoded.withColumn("reasons", payment_rejection_reasons(decoded))
    return judged.withColumn("is_valid", F.size("reasons") == 0)


def judge_payment_messages(landed: DataFrame) -> DataFrame:
    """Decoded distinct payment messages with ``reasons`` and ``is_valid`` (internal columns kept)."""
    return judge_payments(distinct_messages(landed))


def payment_message_validation(landed: DataFrame) -> DataFrame:
    """Judge every distinct payment message against the payment table's constraints.

    Valid messages can be stored; the others carry one reason code per failed
    check, so a stream never stops on bad input.
    """
    return judge_payment_messages(landed).select(
        "kafka_partition", "kafka_offset", "transaction_id", "is_valid", "reasons"
    )


def stored_payment_columns() -> list[Column]:
    """Expressions turning decoded payment messages into rows of the payment table.

    Text as sent, ``montant`` the JSON number rounded half away from zero to
    2 places, the event time parsed with any zone offset ignored, and
    ``created_at`` the message's arrival time.
    """
    return [
        F.col("transaction_id"),
        F.round("_montant_exact", 2).cast(schemas.MONEY).alias("montant"),
        F.col("devise"),
        F.col("methode_paiement"),
        F.col("numero_telephone"),
        F.col("pays"),
        parse_iso_timestamp(F.col("timestamp_transaction")).alias("timestamp_transaction"),
        F.col("statut"),
        F.col("client_id"),
        F.col("produit_id"),
        F.col("kafka_ts").alias("created_at"),
    ]


def to_stored_payments(valid: DataFrame) -> DataFrame:
    """Valid decoded messages as rows of the payment table (see :func:`stored_payment_columns`)."""
    return valid.select(*stored_payment_columns())


def decode_rate_fields(msgs: DataFrame) -> DataFrame:
    """Decode rate messages, applying defaults for absent keys; keeps internal columns."""
    keys = ("devise_source", "devise_cible", "taux", "timestamp", "source")
    df = _parse_object(msgs, keys, "taux")
    texts = {}
    for key, default in RATE_TEXT_DEFAULTS.items():
        texts[key] = F.when(F.col("parsed"), F.when(F.col(f"_t_{key}").isNull(), F.lit(default)).otherwise(_text(key)))
    rate_text = F.when(F.col("_t_taux") == "STRING", _value("taux", "string"))
    rate_text_ok = F.coalesce(rate_text.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))
    taux = F.when(_is_number("taux"), _value("taux", "double")).when(
        rate_text_ok, rate_text.try_cast("double")
    )
    exact = F.when(_is_number("taux"), _value("taux", EXACT_NUMBER)).when(
        rate_text_ok, rate_text.try_cast(EXACT_NUMBER)
    )
    collected = F.when(
        F.col("parsed"),
        F.when(F.col("_t_timestamp").isNull(), F.col("kafka_ts")).otherwise(parse_iso_timestamp(_text("timestamp"))),
    )
    return df.select(
        *MESSAGE_META,
        "msg_value",
        "parsed",
        texts["devise_source"].alias("devise_source"),
        texts["devise_cible"].alias("devise_cible"),
        taux.alias("taux"),
        collected.alias("timestamp_collecte"),
        texts["source"].alias("source"),
        exact.alias("_taux_exact"),
        *[F.col(f"_t_{k}") for k in keys],
    )


def decode_rate_messages(landed: DataFrame) -> DataFrame:
    """Decode every distinct landed rate message, filling defaults for absent keys.

    Absent keys take 'XOF', 'USD', 'Kafka' and the message's arrival time; a
    key present with JSON null stays NULL.  ``taux`` is a JSON number, or text
    holding a plain decimal number, as a double.  ``taux_inverse`` is ignored.
    """
    decoded = decode_rate_fields(distinct_messages(landed))
    return decoded.select(
        "kafka_partition", "kafka_offset", "parsed", "devise_source", "devise_cible", "taux", "timestamp_collecte", "source"
    )


def rate_rejection_reasons() -> Column:
    """One code per failed constraint of the rate table, empty when the rate can be stored."""
    rounded = F.round(F.col("_taux_exact"), 6)
    checks = [
        (F.col("_t_taux").isNull(), "missing_taux"),
        (F.col("_t_taux").isNotNull() & F.col("_taux_exact").isNull(), "taux_not_number"),
        (F.col("_taux_exact").isNotNull() & ~F.coalesce(fits_decimal(rounded, 10, 6), F.lit(False)), "taux_out_of_range"),
        (F.col("timestamp_collecte").isNull(), "bad_timestamp"),
    ]
    for key, limit in schemas.RATE_TEXT_LIMITS.items():
        checks.append((F.coalesce(F.length(key) > limit, F.lit(False)), f"{key}_too_long"))
    per_check = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))
    return F.when(F.col("parsed"), per_check).otherwise(F.array(F.lit("not_json_object")))


def judge_rates(msgs: DataFrame) -> DataFrame:
    """Decode and judge rate messages as given (no deduplication); internal columns kept."""
    judged = decode_rate_fields(msgs).withColumn("reasons", rate_rejection_reasons())
    return judged.withColumn("is_valid", F.size("reasons") == 0)


def judge_rate_messages(landed: DataFrame) -> DataFrame:
    """Decoded distinct rate messages with ``reasons`` and ``is_valid`` (internal columns kept)."""
    return judge_rates(distinct_messages(landed))


def rate_message_validation(landed: DataFrame) -> DataFrame:
    """Judge every distinct rate message against the rate table's constraints."""
    return judge_rate_messages(landed).select("kafka_partition", "kafka_offset", "is_valid", "reasons")


def to_stored_rates(valid: DataFrame) -> DataFrame:
    """Valid decoded rate messages as rows of the rate table (``taux`` rounded half away from zero to 6 places)."""
    return valid.select(
        "devise_source",
        "devise_cible",
        F.round("_taux_exact", 6).cast(schemas.RATE).alias("taux"),
        "timestamp_collecte",
        "source",
    )


# DuckDB SQL stating the decoded and judged distinct payment messages, as a
# WITH clause ending in the relation ``judged``; the queries built on the
# payment stream add their final SELECT to it.
JUDGED_PAYMENT_MESSAGES_SQL = r"""
WITH m AS (SELECT DISTINCT * FROM paiement_messages),
p AS (
  SELECT *, CASE WHEN json_valid(msg_value) THEN CAST(msg_value AS JSON) END AS j FROM m),
o AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed FROM p),
t AS (
  SELECT *,
    CASE WHEN parsed THEN json_type(j, '$.transaction_id') END AS t_transaction_id,
    CASE WHEN parsed THEN json_type(j, '$.montant') END AS t_montant,
    CASE WHEN parsed THEN json_type(j, '$.devise') END AS t_devise,
    CASE WHEN parsed THEN json_type(j, '$.methode_paiement') END AS t_methode_paiement,
    CASE WHEN parsed THEN json_type(j, '$.numero_telephone') END AS t_numero_telephone,
    CASE WHEN parsed THEN json_type(j, '$.pays') END AS t_pays,
    CASE WHEN parsed THEN json_type(j, '$.timestamp_transaction') END AS t_timestamp_transaction,
    CASE WHEN parsed THEN json_type(j, '$.statut') END AS t_statut,
    CASE WHEN parsed THEN json_type(j, '$.client_id') END AS t_client_id,
    CASE WHEN parsed THEN json_type(j, '$.produit_id') END AS t_produit_id
  FROM o),
decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value, parsed,
    CASE WHEN parsed THEN list_filter([
      CASE WHEN t_client_id IS NOT NULL THEN 'client_id' END,
      CASE WHEN t_devise IS NOT NULL THEN 'devise' END,
      CASE WHEN t_methode_paiement IS NOT NULL THEN 'methode_paiement' END,
      CASE WHEN t_montant IS NOT NULL THEN 'montant' END,
      CASE WHEN t_numero_telephone IS NOT NULL THEN 'numero_telephone' END,
      CASE WHEN t_pays IS NOT NULL THEN 'pays' END,
      CASE WHEN t_produit_id IS NOT NULL THEN 'produit_id' END,
      CASE WHEN t_statut IS NOT NULL THEN 'statut' END,
      CASE WHEN t_timestamp_transaction IS NOT NULL THEN 'timestamp_transaction' END,
      CASE WHEN t_transaction_id IS NOT NULL THEN 'transaction_id' END], lambda x: x IS NOT NULL)
    ELSE CAST([] AS VARCHAR[]) END AS present_keys,
    CASE WHEN t_transaction_id = 'VARCHAR' THEN json_extract_string(j, '$.transaction_id') END AS transaction_id,
    CASE WHEN t_montant IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.montant') AS DOUBLE) END AS montant,
    CASE WHEN t_devise = 'VARCHAR' THEN json_extract_string(j, '$.devise') END AS devise,
    CASE WHEN t_methode_paiement = 'VARCHAR' THEN json_extract_string(j, '$.methode_paiement') END AS methode_paiement,
    CASE WHEN t_numero_telephone = 'VARCHAR' THEN json_extract_string(j, '$.numero_telephone') END AS numero_telephone,
    CASE WHEN t_pays = 'VARCHAR' THEN json_extract_string(j, '$.pays') END AS pays,
    CASE WHEN t_timestamp_transaction = 'VARCHAR' THEN json_extract_string(j, '$.timestamp_transaction') END AS timestamp_transaction,
    CASE WHEN t_statut = 'VARCHAR' THEN json_extract_string(j, '$.statut') END AS statut,
    CASE WHEN t_client_id = 'VARCHAR' THEN json_extract_string(j, '$.client_id') END AS client_id,
    CASE WHEN t_produit_id = 'VARCHAR' THEN json_extract_string(j, '$.produit_id') END AS produit_id,
    CASE WHEN t_montant IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.montant') AS DECIMAL(38,18)) END AS montant_exact,
    t_transaction_id, t_montant, t_devise, t_methode_paiement, t_timestamp_transaction, t_statut
  FROM t),
checked AS (
  SELECT *,
    TRY_CAST(round(montant_exact, 2) AS DECIMAL(15,2)) AS montant_stored,
    CASE WHEN regexp_full_match(timestamp_transaction, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?')
      THEN TRY_CAST(regexp_extract(timestamp_transaction, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                    regexp_extract(timestamp_transaction, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) AS TIMESTAMP)
    END AS ts_parsed
  FROM decoded),
judged AS (
  SELECT *,
    CASE WHEN parsed THEN list_filter([
      CASE WHEN t_transaction_id IS NULL THEN 'missing_transaction_id' END,
      CASE WHEN t_montant IS NULL THEN 'missing_montant' END,
      CASE WHEN t_devise IS NULL THEN 'missing_devise' END,
      CASE WHEN t_methode_paiement IS NULL THEN 'missing_methode_paiement' END,
      CASE WHEN t_timestamp_transaction IS NULL THEN 'missing_timestamp_transaction' END,
      CASE WHEN t_statut IS NULL THEN 'missing_statut' END,
      CASE WHEN t_transaction_id IS NOT NULL AND transaction_id IS NULL THEN 'transaction_id_not_text' END,
      CASE WHEN t_methode_paiement IS NOT NULL AND methode_paiement IS NULL THEN 'methode_paiement_not_text' END,
      CASE WHEN t_montant IS NOT NULL AND t_montant NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'montant_not_number' END,
      CASE WHEN t_montant IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND montant_stored IS NULL THEN 'montant_out_of_range' END,
      CASE WHEN t_timestamp_transaction IS NOT NULL AND ts_parsed IS NULL THEN 'bad_timestamp_transaction' END,
      CASE WHEN length(transaction_id) > 100 THEN 'transaction_id_too_long' END,
      CASE WHEN length(devise) > 3 THEN 'devise_too_long' END,
      CASE WHEN length(methode_paiement) > 50 THEN 'methode_paiement_too_long' END,
      CASE WHEN length(numero_telephone) > 20 THEN 'numero_telephone_too_long' END,
      CASE WHEN length(pays) > 3 THEN 'pays_too_long' END,
      CASE WHEN length(statut) > 20 THEN 'statut_too_long' END,
      CASE WHEN length(client_id) > 100 THEN 'client_id_too_long' END,
      CASE WHEN length(produit_id) > 100 THEN 'produit_id_too_long' END], lambda x: x IS NOT NULL)
    ELSE ['not_json_object'] END AS reasons
  FROM checked),
valid AS (
  SELECT * FROM judged WHERE len(reasons) = 0)
"""

DECODE_PAYMENT_MESSAGES_SQL = JUDGED_PAYMENT_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, kafka_ts, msg_key, parsed, present_keys, transaction_id, montant, devise,
       methode_paiement, numero_telephone, pays, timestamp_transaction, statut, client_id, produit_id
FROM decoded
"""

PAYMENT_MESSAGE_VALIDATION_SQL = JUDGED_PAYMENT_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, transaction_id, len(reasons) = 0 AS is_valid, reasons FROM judged
"""

# Rule hits of every distinct payment message that the anomaly table can store.
MESSAGE_HITS_SQL = r"""
, cand AS (
  SELECT * FROM checked
  WHERE montant IS NOT NULL AND transaction_id IS NOT NULL AND montant_stored IS NOT NULL
    AND length(transaction_id) <= 100 AND coalesce(length(pays) <= 3, true)
    AND coalesce(length(methode_paiement) <= 50, true)),
hits AS (
  SELECT kafka_partition, kafka_offset, transaction_id, 'MONTANT_SUSPECT' AS type_anomalie,
         'Montant ' || format('{:,.0f}', montant) || ' XOF dépasse le seuil de 500,000 XOF' AS description,
         montant_stored AS montant, methode_paiement, pays, kafka_ts AS timestamp_detection,
         CASE WHEN montant > 1000000 THEN 'HIGH' ELSE 'MEDIUM' END AS severite
  FROM cand WHERE montant > 500000
  UNION ALL
  SELECT kafka_partition, kafka_offset, transaction_id, 'PAYS_BLOQUE',
         'Transaction depuis pays non autorisé : ' || coalesce(pays, 'None'),
         montant_stored, methode_paiement, pays, kafka_ts, 'CRITICAL'
  FROM cand WHERE pays IS NULL OR pays NOT IN ('SN', 'ML', 'CI', 'BF', 'GN')
  UNION ALL
  SELECT kafka_partition, kafka_offset, transaction_id, 'ECHEC_MONTANT_ELEVE',
         'Échec d''une transaction de ' || format('{:,.0f}', montant) || ' XOF',
         montant_stored, methode_paiement, pays, kafka_ts, 'MEDIUM'
  FROM cand WHERE statut = 'FAILED' AND montant > 100000)
"""

# First valid message of every transaction id in arrival order.
FIRST_VALID_ARRIVALS_SQL = r"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
  FROM valid),
arrivals AS (
  SELECT transaction_id, montant_stored AS montant, devise, methode_paiement, numero_telephone, pays,
         ts_parsed AS timestamp_transaction, statut, client_id, produit_id, kafka_ts AS created_at,
         kafka_partition, kafka_offset, kafka_ts
  FROM ranked WHERE rn = 1),
new_payments AS (
  SELECT transaction_id, montant, devise, methode_paiement, numero_telephone, pays, timestamp_transaction, statut,
         client_id, produit_id, created_at
  FROM arrivals a WHERE NOT EXISTS (SELECT 1 FROM paiements p WHERE p.transaction_id = a.transaction_id))
"""

# Decoded and judged distinct rate messages, as a WITH clause ending in ``valid_rates``.
JUDGED_RATE_MESSAGES_SQL = r"""
WITH rm AS (SELECT DISTINCT * FROM taux_messages),
rp AS (SELECT *, CASE WHEN json_valid(msg_value) THEN CAST(msg_value AS JSON) END AS j FROM rm),
ro AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed FROM rp),
rt AS (
  SELECT *,
    CASE WHEN parsed THEN json_type(j, '$.devise_source') END AS t_devise_source,
    CASE WHEN parsed THEN json_type(j, '$.devise_cible') END AS t_devise_cible,
    CASE WHEN parsed THEN json_type(j, '$.taux') END AS t_taux,
    CASE WHEN parsed THEN json_type(j, '$.timestamp') END AS t_timestamp,
    CASE WHEN parsed THEN json_type(j, '$.source') END AS t_source,
    json_extract_string(j, '$.taux') AS taux_text,
    json_extract_string(j, '$.timestamp') AS ts_text
  FROM ro),
rates_decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, parsed,
    CASE WHEN parsed THEN CASE WHEN t_devise_source IS NULL THEN 'XOF'
      WHEN t_devise_source = 'VARCHAR' THEN json_extract_string(j, '$.devise_source') END END AS devise_source,
    CASE WHEN parsed THEN CASE WHEN t_devise_cible IS NULL THEN 'USD'
      WHEN t_devise_cible = 'VARCHAR' THEN json_extract_string(j, '$.devise_cible') END END AS devise_cible,
    CASE WHEN t_taux IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.taux') AS DOUBLE)
         WHEN t_taux = 'VARCHAR' AND regexp_full_match(taux_text, '-?\d+(\.\d+)?') THEN CAST(taux_text AS DOUBLE) END AS taux,
    CASE WHEN parsed THEN CASE WHEN t_timestamp IS NULL THEN kafka_ts
      WHEN t_timestamp = 'VARCHAR' AND regexp_full_match(ts_text, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?')
      THEN TRY_CAST(regexp_extract(ts_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                    regexp_extract(ts_text, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) AS TIMESTAMP) END END
      AS timestamp_collecte,
    CASE WHEN parsed THEN CASE WHEN t_source IS NULL THEN 'Kafka'
      WHEN t_source = 'VARCHAR' THEN json_extract_string(j, '$.source') END END AS source,
    CASE WHEN t_taux IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(taux_text AS DECIMAL(38,18))
         WHEN t_taux = 'VARCHAR' AND regexp_full_match(taux_text, '-?\d+(\.\d+)?') THEN TRY_CAST(taux_text AS DECIMAL(38,18)) END
      AS taux_exact,
    t_taux
  FROM rt),
rates_judged AS (
  SELECT *,
    TRY_CAST(round(taux_exact, 6) AS DECIMAL(10,6)) AS taux_stored,
    CASE WHEN parsed THEN list_filter([
      CASE WHEN t_taux IS NULL THEN 'missing_taux' END,
      CASE WHEN t_taux IS NOT NULL AND taux_exact IS NULL THEN 'taux_not_number' END,
      CASE WHEN taux_exact IS NOT NULL AND TRY_CAST(round(taux_exact, 6) AS DECIMAL(10,6)) IS NULL THEN 'taux_out_of_range' END,
      CASE WHEN timestamp_collecte IS NULL THEN 'bad_timestamp' END,
      CASE WHEN length(devise_source) > 3 THEN 'devise_source_too_long' END,
      CASE WHEN length(devise_cible) > 3 THEN 'devise_cible_too_long' END,
      CASE WHEN length(source) > 50 THEN 'source_too_long' END], lambda x: x IS NOT NULL)
    ELSE ['not_json_object'] END AS reasons
  FROM rates_decoded),
valid_rates AS (SELECT * FROM rates_judged WHERE len(reasons) = 0)
"""

DECODE_RATE_MESSAGES_SQL = JUDGED_RATE_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, parsed, devise_source, devise_cible, taux, timestamp_collecte, source FROM rates_decoded
"""

RATE_MESSAGE_VALIDATION_SQL = JUDGED_RATE_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, len(reasons) = 0 AS is_valid, reasons FROM rates_judged
"""
