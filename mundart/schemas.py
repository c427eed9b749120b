"""Fixed schemas of the corpus tables.

Tables are always read with these schemas, never inferred, so that a file with
a drifting type fails loudly instead of silently changing the results.
"""

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TOKEN_COLUMNS = [
    "token_id", "transcript_id", "speaker_id", "event_id", "token_seq", "ortho", "phon",
    "text_in_ortho", "pos", "fine_pos", "lemma", "dep", "entity_type",
]

TABLES: dict[str, T.StructType] = {
    "tokens": _struct(
        ("token_id", L), ("transcript_id", L), ("speaker_id", L), ("event_id", L),
        ("token_seq", I), ("ortho", S), ("phon", S), ("text_in_ortho", S), ("pos", S),
        ("fine_pos", S), ("lemma", S), ("dep", S), ("entity_type", S),
    ),
    "speech_events": _struct(("event_id", L), ("start_us", L), ("end_us", L)),
    "annotations": _struct(("annotation_id", L), ("token_id", L), ("tokenset_id", L)),
    "annotation_tags": _struct(("annotation_id", L), ("tag_id", L), ("layer_id", L), ("tag_seq", I)),
    "tags": _struct(("tag_id", L), ("tag_name", S), ("generation", I)),
    "tag_layers": _struct(("layer_id", L), ("layer_name", S)),
    "tokensets": _struct(("tokenset_id", L), ("first_token_id", L), ("last_token_id", L)),
    "set_members": _struct(("tokenset_id", L), ("token_id", L)),
    "speakers": _struct(("speaker_id", L), ("code", S), ("person_id", L), ("group_id", L), ("place_id", L)),
    "persons": _struct(("person_id", L), ("is_female", B)),
    "speaker_groups": _struct(("group_id", L), ("age_group", S)),
    "tag_catalog": _struct(
        ("catalog_pos", I), ("tag_id", L), ("tag_abbrev", S), ("tag_name", S), ("tag_gene", I),
        ("tag_ebene_id", L), ("children_ids", S),
    ),
}

# Tables with rows for every stretch of speech; the others describe tags and speakers.
GROWING = ("tokens", "speech_events", "annotations", "annotation_tags", "tokensets", "set_members")

# One catalog entry as it appears in the JSON tag catalog (no position field).
CATALOG_ENTRY = _struct(
    ("tag_id", L), ("tag_abbrev", S), ("tag_name", S), ("tag_gene", I), ("tag_ebene_id", L),
    ("children_ids", S),
)
CATALOG_FILE = T.ArrayType(_struct(("tags", T.ArrayType(CATALOG_ENTRY))))

# A token's direct tag group: all links of one tag name, in sequence order.
TAG_GROUP = _struct(
    ("tag_name", S), ("tag_seqs", T.ArrayType(I)), ("tag_ids", T.ArrayType(L)),
    ("generations", T.ArrayType(I)),
)
TAG_GROUPS = T.ArrayType(TAG_GROUP)
