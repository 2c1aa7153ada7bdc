"""The jobs' results restated as DuckDB SQL over the input tables.

Each constant is one SELECT over views named like the input tables
(onto_statements, onto_edges, trait_mappings, ...).  They are an independent
statement of what the Spark jobs compute, used to check them: the tests run
both and compare the rows.  Shared steps (identifier normalisation, term
tables, the subclass closure) are written once as common table expressions
and composed into each query; DuckDB evaluates only the ones a query uses.
"""

from __future__ import annotations

# White space as Python's str.strip() sees it (RE2 syntax).
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _expand(curie: str) -> str:
    """IRI of a CURIE: dbpedia rule, else registry prefix by priority; null when unknown."""
    return (
        f"CASE WHEN contains({curie}, 'DBR') THEN 'http://dbpedia.org/resource/' || split_part({curie}, ':', 2) "
        f"WHEN NOT contains({curie}, ':') THEN NULL "
        f"ELSE (SELECT er.iri_prefix FROM expand_rule er WHERE er.lp = lower(split_part({curie}, ':', 1))) "
        f"|| substr({curie}, strpos({curie}, ':') + 1) END"
    )


def _compact_select(source: str) -> str:
    """(iri, curie) for the distinct ``iri`` values of ``source``."""
    return f"""
    SELECT x.iri, coalesce(
        (SELECT r.shown || ':' || substr(x.iri, length(r.iri_prefix) + 1) FROM compact_rule r
          WHERE starts_with(x.iri, r.iri_prefix) ORDER BY length(r.iri_prefix) DESC LIMIT 1),
        CASE WHEN contains(x.iri, 'http://dbpedia.org') THEN 'DBR:' || regexp_extract(x.iri, '[^/]*$')
             ELSE x.iri END) AS curie
    FROM (SELECT DISTINCT iri FROM {source} WHERE iri IS NOT NULL) x"""


_IS_IRI = "(contains(raw, '<') OR contains(raw, 'http'))"

_BASE = rf"""
compact_rule AS (
    SELECT iri_prefix,
           CASE upper(arg_min(prefix, (priority, prefix))) WHEN 'OBO' THEN 'obo' WHEN 'NCBITAXON' THEN 'NCBITaxon'
                ELSE upper(arg_min(prefix, (priority, prefix))) END AS shown
    FROM curie_prefixes GROUP BY iri_prefix),
expand_rule AS (
    SELECT lower(prefix) AS lp, arg_min(iri_prefix, (priority, length(iri_prefix), iri_prefix)) AS iri_prefix
    FROM curie_prefixes GROUP BY lower(prefix)),
all_raw AS (
    SELECT subject AS raw FROM onto_edges UNION SELECT object FROM onto_edges
    UNION SELECT subject FROM onto_entailed_edges UNION SELECT object FROM onto_entailed_edges
    UNION SELECT subject FROM onto_statements),
raw_pieces AS (
    SELECT raw, p.pos, {_strip('p.piece')} AS iri
    FROM all_raw, unnest(string_split(replace(replace(raw, '<', ''), '>', ''), ',')) WITH ORDINALITY AS p(piece, pos)
    WHERE {_IS_IRI}),
piece_curie AS ({_compact_select('raw_pieces')}),
norm AS (
    SELECT raw, raw AS normalized FROM all_raw WHERE raw IS NOT NULL AND NOT {_IS_IRI}
    UNION ALL
    SELECT rp.raw, string_agg(pc.curie, ',' ORDER BY rp.pos) FROM raw_pieces rp JOIN piece_curie pc ON rp.iri = pc.iri
    GROUP BY rp.raw),
asserted AS (
    SELECT DISTINCT n1.normalized AS Subject, n2.normalized AS Object
    FROM onto_edges e JOIN norm n1 ON e.subject = n1.raw JOIN norm n2 ON e.object = n2.raw
    WHERE e.predicate = 'rdfs:subClassOf'),
entailed AS (
    SELECT DISTINCT n1.normalized AS Subject, n2.normalized AS Object
    FROM onto_entailed_edges e JOIN norm n1 ON e.subject = n1.raw JOIN norm n2 ON e.object = n2.raw
    WHERE e.predicate = 'rdfs:subClassOf'),
class_raw AS (SELECT DISTINCT subject FROM onto_statements WHERE predicate = 'rdf:type' AND object = 'owl:Class'),
deprecated_raw AS (SELECT DISTINCT subject FROM onto_statements WHERE predicate = 'owl:deprecated' AND value = 'true'),
classes AS (
    SELECT DISTINCT n.normalized AS Subject FROM class_raw c JOIN norm n ON c.subject = n.raw
    WHERE NOT starts_with(c.subject, '_:')),
deprecated_classes AS (
    SELECT DISTINCT n.normalized AS Subject FROM deprecated_raw d JOIN norm n ON d.subject = n.raw
    WHERE NOT starts_with(d.subject, '_:')),
class_iri AS (SELECT Subject AS curie, {_expand('Subject')} AS iri FROM classes),
label_rows AS (
    SELECT n.normalized AS Subject, min(s.value) AS v
    FROM onto_statements s JOIN norm n ON s.subject = n.raw
    WHERE s.predicate = 'rdfs:label' AND s.value IS NOT NULL AND NOT starts_with(s.subject, '_:')
      AND s.subject IN (SELECT subject FROM class_raw) AND s.subject NOT IN (SELECT subject FROM deprecated_raw)
    GROUP BY n.normalized),
labels AS (SELECT Subject, {_strip('v')} AS Object, {_expand('Subject')} AS IRI FROM label_rows),
synonyms AS (
    SELECT DISTINCT n.normalized AS Subject, s.value AS Object
    FROM onto_statements s JOIN norm n ON s.subject = n.raw
    WHERE s.predicate = 'oboInOwl:hasExactSynonym' AND NOT starts_with(s.subject, '_:')),
xrefs AS (
    SELECT DISTINCT n.normalized AS Subject, s.value AS Object, s.graph AS graph
    FROM onto_statements s JOIN norm n ON s.subject = n.raw
    WHERE s.predicate = 'oboInOwl:hasDbXref' AND NOT starts_with(s.subject, '_:')),
parent_rows AS (SELECT DISTINCT Subject, Object AS Parent FROM asserted WHERE NOT starts_with(Object, '_')),
parents AS (
    SELECT Subject, Parent, count(*) OVER (PARTITION BY Subject) AS parent_count FROM parent_rows),
closure_edges AS (SELECT Subject, Object FROM asserted WHERE NOT starts_with(Object, '_:') AND NOT contains(Object, ',')),
closure_nodes AS (SELECT Subject AS T FROM closure_edges UNION SELECT Object FROM closure_edges),
paths(Subject, Object, d) AS (
    SELECT Subject, Object, 1 FROM closure_edges
    UNION
    SELECT p.Subject, e.Object, p.d + 1 FROM paths p JOIN closure_edges e ON p.Object = e.Subject
    WHERE p.d < (SELECT count(*) FROM closure_nodes)),
closure AS (
    SELECT Subject, Object, CAST(min(d) AS INTEGER) AS min_distance FROM (
        SELECT Subject, Object, d FROM paths UNION ALL SELECT T, T, 0 FROM closure_nodes)
    GROUP BY Subject, Object),
restrictions AS (
    SELECT s.stanza, s.subject, p.object AS predicate, f.object AS object,
           CASE f.predicate WHEN 'owl:someValuesFrom' THEN 'some' ELSE 'only' END AS quantifier
    FROM onto_statements s
    JOIN onto_statements p ON p.subject = s.object AND p.predicate = 'owl:onProperty'
    JOIN onto_statements f ON f.subject = s.object AND f.predicate IN ('owl:someValuesFrom', 'owl:allValuesFrom')
    WHERE s.predicate = 'rdfs:subClassOf'),
location_rows AS (
    SELECT DISTINCT n.normalized AS term, r.object AS location, r.quantifier
    FROM restrictions r JOIN norm n ON r.subject = n.raw
    WHERE r.predicate = 'XFO:0000700' AND NOT starts_with(r.object, '_')),
locations AS (
    SELECT * FROM location_rows l
    WHERE l.quantifier = 'some'
       OR NOT EXISTS (SELECT 1 FROM location_rows o WHERE o.term = l.term AND o.quantifier = 'some')),
walk_edges AS (SELECT Subject, Parent AS Object FROM parents WHERE Parent <> 'owl:Thing'),
walk_nodes AS (SELECT Subject AS T FROM walk_edges UNION SELECT Object FROM walk_edges),
walk(Subject, Object, d) AS (
    SELECT Subject, Subject, 0 FROM labels
    UNION
    SELECT w.Subject, e.Object, w.d + 1 FROM walk w JOIN walk_edges e ON w.Object = e.Subject
    WHERE w.d < (SELECT count(*) FROM walk_nodes)),
nearest AS (
    SELECT w.Subject, arg_min(w.Object, (w.d, w.Object)) AS source_term, CAST(min(w.d) AS INTEGER) AS distance
    FROM walk w WHERE w.Object IN (SELECT term FROM locations) GROUP BY w.Subject),
inherited_locations AS (
    SELECT l.Subject, j.loc AS DiseaseLocation, CASE WHEN j.loc IS NULL THEN NULL ELSE n.source_term END AS source_term,
           CASE WHEN j.loc IS NULL THEN NULL ELSE n.distance END AS distance
    FROM labels l LEFT JOIN nearest n ON l.Subject = n.Subject
    LEFT JOIN (SELECT term, string_agg(DISTINCT location, ',' ORDER BY location) AS loc FROM locations GROUP BY term) j
      ON j.term = n.source_term),
countable AS (
    SELECT iri AS IRI, min(curie) AS Subject FROM class_iri
    WHERE iri IS NOT NULL
      AND NOT regexp_matches(iri, 'BFO_|CHEBI_|PATO_|NCBITaxon_|dbpedia\.org|CL_|CLO_|UO_|GO_|BAO_|BTO_|IAO_|EO_|FBbt_|FMA_|UBERON_|IDO_|MA_|FBdv_')
    GROUP BY iri),
closure_iris AS (
    SELECT DISTINCT a.iri AS desc_iri, b.iri AS IRI FROM closure c
    JOIN class_iri a ON a.curie = c.Subject JOIN class_iri b ON b.curie = c.Object
    UNION SELECT iri, iri FROM class_iri WHERE iri IS NOT NULL)
"""


def _with(body: str, *, recursive: bool = True) -> str:
    return f"WITH {'RECURSIVE ' if recursive else ''}{_BASE},\n{body}"


def _mapping_ctes(filter_sql: str, groups_sql: str = "SELECT 'XFO' AS Ontology") -> str:
    """Mapping pieces, instances, direct and reached pairs over mapping rows matching ``filter_sql``."""
    return rf"""
m_groups AS ({groups_sql}),
m_rows AS (SELECT *, row_number() OVER () AS rid FROM trait_mappings WHERE {filter_sql}),
m_pieces AS (
    SELECT m.rid, m.Ontology, m.SourceTermID, m.SourceTerm, m.MappingScore, {_strip('p.piece')} AS MappedTermIRI,
           CAST(p.pos AS INTEGER) AS piece_index
    FROM m_rows m, unnest(string_split(m.MappedTermIRI, ',')) WITH ORDINALITY AS p(piece, pos)
    WHERE m.MappedTermIRI IS NOT NULL),
m_known AS (SELECT * FROM m_pieces WHERE MappedTermIRI IN (SELECT iri FROM class_iri WHERE iri IS NOT NULL)),
m_instances AS (
    SELECT Ontology, SourceTermID AS record_id, MappedTermIRI AS term_iri,
           CASE WHEN SourceTerm IS NULL THEN [] ELSE [SourceTerm] END AS labels, false AS keyed
    FROM m_known WHERE NOT (contains(SourceTermID, 'http://') OR contains(SourceTermID, 'https://'))
    UNION ALL
    SELECT Ontology, SourceTermID, arg_min(MappedTermIRI, (-MappingScore, piece_index, MappedTermIRI)),
           coalesce(list_sort(list_distinct(list(SourceTerm) FILTER (WHERE SourceTerm IS NOT NULL))), []), true
    FROM m_known WHERE contains(SourceTermID, 'http://') OR contains(SourceTermID, 'https://')
    GROUP BY Ontology, SourceTermID),
m_direct AS (
    SELECT DISTINCT Ontology, MappedTermIRI AS IRI, SourceTermID AS record_id FROM m_rows
    WHERE MappedTermIRI IS NOT NULL),
m_reached AS (
    SELECT DISTINCT i.Ontology, c.IRI, i.record_id FROM m_instances i JOIN closure_iris c ON c.desc_iri = i.term_iri),
m_counts AS (
    SELECT g.Ontology, t.IRI,
           (SELECT count(*) FROM m_direct d WHERE d.Ontology = g.Ontology AND d.IRI = t.IRI) AS Direct,
           (SELECT count(*) FROM m_reached r WHERE r.Ontology = g.Ontology AND r.IRI = t.IRI
              AND NOT EXISTS (SELECT 1 FROM m_direct d WHERE d.Ontology = r.Ontology AND d.IRI = r.IRI
                              AND d.record_id = r.record_id)) AS Inherited
    FROM countable t, m_groups g)
"""


def _ontology_filter(acr: str = "XFO") -> str:
    return f"Ontology = '{acr}'"


# ---- identifiers ------------------------------------------------------------------
IRI_TO_CURIE_SQL = _with(rf"""
iris AS (
    SELECT DISTINCT {_strip('p.piece')} AS iri
    FROM (SELECT subject AS raw FROM onto_edges UNION SELECT object FROM onto_edges UNION SELECT subject FROM onto_statements) v,
         unnest(string_split(replace(replace(raw, '<', ''), '>', ''), ',')) AS p(piece)
    WHERE {_IS_IRI}),
iri_curie AS ({_compact_select('iris')})
SELECT iri, curie FROM iri_curie""")

NORMALIZED_EDGE_OBJECTS_SQL = _with("""
objs AS (SELECT DISTINCT object AS raw FROM onto_edges WHERE object IS NOT NULL)
SELECT o.raw, n.normalized FROM objs o JOIN norm n ON o.raw = n.raw""")

CLASS_IRIS_SQL = _with("x AS (SELECT 1) SELECT curie, iri FROM class_iri")

COUNTABLE_TERMS_SQL = _with("x AS (SELECT 1) SELECT IRI, Subject FROM countable")

# ---- term tables ----------------------------------------------------------------------
TERM_LABELS_SQL = _with("x AS (SELECT 1) SELECT Subject, Object, IRI FROM labels")

EXACT_SYNONYMS_SQL = _with("x AS (SELECT 1) SELECT Subject, Object FROM synonyms")

CROSS_REFERENCES_SQL = _with("x AS (SELECT 1) SELECT Subject, Object, graph FROM xrefs")

ONTOLOGY_VERSION_SQL = """
SELECT coalesce(max(value), '') AS version FROM onto_statements
WHERE predicate = 'owl:versionInfo' AND value IS NOT NULL"""

SHARED_SYNONYMS_SQL = _with(f"""
nf AS (SELECT DISTINCT lower({_strip('Object')}) AS synonym, Subject FROM synonyms WHERE Object IS NOT NULL)
SELECT synonym, list_sort(list(Subject)) AS terms, count(*) AS term_count FROM nf GROUP BY synonym HAVING count(*) >= 2""")

# ---- hierarchy -------------------------------------------------------------------------
ASSERTED_EDGES_SQL = _with("x AS (SELECT 1) SELECT Subject, Object FROM asserted")

ENTAILED_EDGES_SQL = _with("x AS (SELECT 1) SELECT Subject, Object FROM entailed")

SUBCLASS_CLOSURE_SQL = _with("x AS (SELECT 1) SELECT Subject, Object, min_distance FROM closure")

DIRECT_PARENTS_SQL = _with("x AS (SELECT 1) SELECT Subject, Parent, parent_count FROM parents")

MULTI_PARENT_TERMS_SQL = _with("""
named AS (SELECT DISTINCT Subject, Parent FROM parents WHERE Parent <> 'owl:Thing')
SELECT Subject, list_sort(list(Parent)) AS parents, count(*) AS parent_count FROM named
GROUP BY Subject HAVING count(*) >= 2""")

TERM_DEPTH_SQL = _with("""
x AS (SELECT 1)
SELECT n.T AS term, c.min_distance AS depth FROM closure_nodes n
LEFT JOIN closure c ON c.Subject = n.T AND c.Object = 'XFO:0000001'""")

TERM_DESCENDANT_COUNTS_SQL = _with("""
terms AS (SELECT Subject AS term FROM closure UNION SELECT Object FROM closure)
SELECT t.term,
       (SELECT count(DISTINCT p.Subject) FROM parents p WHERE p.Parent = t.term) AS direct_children,
       (SELECT count(DISTINCT c.Subject) FROM closure c WHERE c.Object = t.term AND c.Subject <> t.term) AS descendants
FROM terms t""")

SUBCLASS_CYCLES_SQL = _with("""
cyclic AS (SELECT DISTINCT e.Subject AS term FROM closure_edges e JOIN closure c ON c.Subject = e.Object AND c.Object = e.Subject),
scc AS (
    SELECT a.Subject AS term, a.Object AS other FROM closure a
    JOIN closure b ON a.Subject = b.Object AND a.Object = b.Subject
    WHERE a.Subject IN (SELECT term FROM cyclic))
SELECT term, count(DISTINCT other) AS cycle_size, min(other) AS component FROM scc GROUP BY term""")

ORPHAN_TERMS_SQL = _with("""
x AS (SELECT 1)
SELECT Subject, 'no_parent' AS reason FROM labels WHERE Subject NOT IN (SELECT Subject FROM parents)
UNION ALL
SELECT l.Subject, 'unknown_parent' FROM labels l
WHERE l.Subject IN (SELECT Subject FROM parents)
  AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.Subject = l.Subject
                  AND (p.Parent = 'owl:Thing' OR p.Parent IN (SELECT Subject FROM labels)))""")

DANGLING_EDGES_SQL = _with("""
flags AS (
    SELECT Subject, Object, Subject NOT IN (SELECT Subject FROM classes) AS s_bad,
           Object <> 'owl:Thing' AND Object NOT IN (SELECT Subject FROM classes) AS o_bad
    FROM asserted)
SELECT Subject, Object, CASE WHEN s_bad AND o_bad THEN 'both' WHEN s_bad THEN 'subject' ELSE 'object' END AS side
FROM flags WHERE s_bad OR o_bad""")

# ---- restrictions and locations -----------------------------------------------------------
UNIVERSAL_RESTRICTION_FILLERS_SQL = """
SELECT a.subject AS id, a.object AS on_property, b.object AS filler
FROM onto_statements a JOIN onto_statements b ON a.subject = b.subject
WHERE a.predicate = 'owl:onProperty' AND b.predicate = 'owl:allValuesFrom'"""

SUBCLASS_RESTRICTIONS_SQL = _with("x AS (SELECT 1) SELECT stanza, subject, predicate, object, quantifier FROM restrictions")

ASSERTED_LOCATIONS_SQL = _with("x AS (SELECT 1) SELECT term, location, quantifier FROM locations")

INHERITED_LOCATIONS_SQL = _with(
    "x AS (SELECT 1) SELECT Subject, DiseaseLocation, source_term, distance FROM inherited_locations"
)

# ---- mappings and counts ------------------------------------------------------------------
BEST_MAPPINGS_SQL = """
SELECT SourceTermID, SourceTerm, MappedTermLabel, MappedTermCURIE, MappedTermIRI, MappingScore FROM (
    SELECT *, row_number() OVER (PARTITION BY SourceTermID ORDER BY MappingScore DESC, MappedTermIRI,
                                 MappedTermCURIE NULLS LAST, SourceTerm NULLS LAST, MappedTermLabel NULLS LAST) AS rn
    FROM trait_mappings WHERE MappingScore >= 0.6 AND MappedTermIRI IS NOT NULL)
WHERE rn = 1"""

SPLIT_MAPPINGS_SQL = _with(
    _mapping_ctes("true")
    + " SELECT SourceTermID, SourceTerm, MappedTermIRI, piece_index, MappingScore FROM m_known"
)

MAPPING_INSTANCES_SQL = _with(
    _mapping_ctes("true") + " SELECT record_id, term_iri, labels, keyed FROM m_instances"
)

_XFO_COUNTS = _mapping_ctes(_ontology_filter())

DIRECT_MAPPING_COUNTS_SQL = _with(_XFO_COUNTS + " SELECT IRI, Direct FROM m_counts")

INHERITED_MAPPING_COUNTS_SQL = _with(_XFO_COUNTS + " SELECT IRI, Inherited FROM m_counts")

MAPPING_COUNTS_SQL = _with(_XFO_COUNTS + " SELECT IRI, Direct, Inherited FROM m_counts")

MAPPING_COUNTS_PER_ONTOLOGY_SQL = _with(
    _mapping_ctes(
        "Ontology IN (SELECT acronym FROM ontology_catalog)", "SELECT DISTINCT acronym AS Ontology FROM ontology_catalog"
    )
    + " SELECT Ontology, IRI, Direct, Inherited FROM m_counts"
)

UNRESOLVABLE_MAPPINGS_SQL = _with(rf"""
pairs AS (SELECT SourceTermID, MappedTermIRI, count(*) AS row_count FROM trait_mappings GROUP BY ALL),
pieces AS (
    SELECT v.MappedTermIRI, {_strip('p.piece')} AS iri
    FROM (SELECT DISTINCT MappedTermIRI FROM trait_mappings WHERE MappedTermIRI IS NOT NULL) v,
         unnest(string_split(v.MappedTermIRI, ',')) AS p(piece)),
known AS (
    SELECT c.iri, bool_or(c.curie IN (SELECT Subject FROM deprecated_classes)) AS dep FROM class_iri c
    WHERE c.iri IS NOT NULL GROUP BY c.iri),
resolution AS (
    SELECT p.MappedTermIRI, bool_or(k.iri IS NULL) AS unknown, bool_or(coalesce(k.dep, false)) AS dep
    FROM pieces p LEFT JOIN known k ON p.iri = k.iri GROUP BY p.MappedTermIRI),
judged AS (
    SELECT p.SourceTermID, p.MappedTermIRI, p.row_count,
           CASE WHEN p.MappedTermIRI IS NULL THEN 'null_term' WHEN v.unknown THEN 'unknown_term'
                WHEN v.dep THEN 'deprecated_term' END AS reason
    FROM pairs p LEFT JOIN resolution v ON p.MappedTermIRI = v.MappedTermIRI)
SELECT SourceTermID, MappedTermIRI, reason, row_count FROM judged WHERE reason IS NOT NULL""")

SCORE_HISTOGRAM_SQL = """
SELECT Ontology, round(least(floor(MappingScore * 20), 19) / 20.0, 2) AS bin_low,
       count(*) AS rows, count(DISTINCT SourceTermID) AS records
FROM trait_mappings GROUP BY ALL"""

LABELS_WITH_COUNTS_SQL = _with(_XFO_COUNTS + """
SELECT l.Subject, l.Object, l.IRI, i.DiseaseLocation, c.Direct, c.Inherited
FROM labels l JOIN inherited_locations i ON i.Subject = l.Subject JOIN m_counts c ON c.IRI = l.IRI""")

# ---- study records ------------------------------------------------------------------------
_PMID = (
    "CASE WHEN pmid IS NULL OR isnan(pmid) THEN 'nan' "
    "WHEN pmid = floor(pmid) AND abs(pmid) < 1e15 THEN replace(CAST(CAST(pmid AS BIGINT) AS VARCHAR) || '.0', '.0', '') "
    "ELSE replace(CAST(pmid AS VARCHAR), '.0', '') END"
)

EXCLUDE_EQTL_SQL = "SELECT id, trait, fetched_at FROM study_records WHERE NOT contains(id, 'eqtl-a')"

CLEAN_PMID_SQL = f"SELECT id, pmid AS pmid_raw, {_PMID} AS pmid FROM study_records"

INGEST_RECORDS_SQL = f"""
SELECT id, trait, {_PMID} AS pmid, year, author, consortium, sex, population, category, subcategory, unit,
       sample_size, ncase, ncontrol, nsnp, note, extra_json, updated_at, fetched_at
FROM study_records WHERE NOT contains(id, 'eqtl-a')"""

_CURRENT = f"""
current_records AS (
    SELECT id, trait, pmid, sample_size, updated_at, fetched_at, version_count FROM (
        SELECT id, trait, {_PMID} AS pmid, sample_size, updated_at, fetched_at,
               count(*) OVER (PARTITION BY id) AS version_count,
               row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetched_at DESC, trait DESC NULLS LAST,
                                  {_PMID} NOT IN ('nan', '0') DESC, {_PMID} DESC, sample_size DESC NULLS LAST) AS rn
        FROM study_records WHERE NOT contains(id, 'eqtl-a'))
    WHERE rn = 1)"""

_REFERENCES = f"""
cited AS (
    SELECT DISTINCT {_PMID} AS pmid FROM study_records WHERE NOT contains(id, 'eqtl-a')),
references_table AS (
    SELECT pmid, journal AS Journal, title AS Title, abstract AS Abstract, year AS Year, url AS URL FROM (
        SELECT p.*, row_number() OVER (PARTITION BY p.pmid ORDER BY p.fetched_at DESC, p.title) AS rn
        FROM publications p WHERE p.pmid IN (SELECT pmid FROM cited WHERE pmid NOT IN ('nan', '0')))
    WHERE rn = 1)"""

UPSERT_RECORDS_SQL = f"WITH {_CURRENT} SELECT * FROM current_records"

DUPLICATE_RECORDS_SQL = """
SELECT id, count(*) AS versions, count(DISTINCT (id, trait, pmid, year, author, consortium, sex, population, category,
       subcategory, unit, sample_size, ncase, ncontrol, nsnp, note, extra_json, updated_at, fetched_at)) AS distinct_versions,
       list_sort(list_filter([
         CASE WHEN count(DISTINCT author) + max(CASE WHEN author IS NULL THEN 1 ELSE 0 END) > 1 THEN 'author' END,
         CASE WHEN count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) > 1 THEN 'category' END,
         CASE WHEN count(DISTINCT consortium) + max(CASE WHEN consortium IS NULL THEN 1 ELSE 0 END) > 1 THEN 'consortium' END,
         CASE WHEN count(DISTINCT extra_json) + max(CASE WHEN extra_json IS NULL THEN 1 ELSE 0 END) > 1 THEN 'extra_json' END,
         CASE WHEN count(DISTINCT fetched_at) + max(CASE WHEN fetched_at IS NULL THEN 1 ELSE 0 END) > 1 THEN 'fetched_at' END,
         CASE WHEN count(DISTINCT ncase) + max(CASE WHEN ncase IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ncase' END,
         CASE WHEN count(DISTINCT ncontrol) + max(CASE WHEN ncontrol IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ncontrol' END,
         CASE WHEN count(DISTINCT note) + max(CASE WHEN note IS NULL THEN 1 ELSE 0 END) > 1 THEN 'note' END,
         CASE WHEN count(DISTINCT nsnp) + max(CASE WHEN nsnp IS NULL THEN 1 ELSE 0 END) > 1 THEN 'nsnp' END,
         CASE WHEN count(DISTINCT pmid) + max(CASE WHEN pmid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'pmid' END,
         CASE WHEN count(DISTINCT population) + max(CASE WHEN population IS NULL THEN 1 ELSE 0 END) > 1 THEN 'population' END,
         CASE WHEN count(DISTINCT sample_size) + max(CASE WHEN sample_size IS NULL THEN 1 ELSE 0 END) > 1 THEN 'sample_size' END,
         CASE WHEN count(DISTINCT sex) + max(CASE WHEN sex IS NULL THEN 1 ELSE 0 END) > 1 THEN 'sex' END,
         CASE WHEN count(DISTINCT subcategory) + max(CASE WHEN subcategory IS NULL THEN 1 ELSE 0 END) > 1 THEN 'subcategory' END,
         CASE WHEN count(DISTINCT trait) + max(CASE WHEN trait IS NULL THEN 1 ELSE 0 END) > 1 THEN 'trait' END,
         CASE WHEN count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END) > 1 THEN 'unit' END,
         CASE WHEN count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) > 1 THEN 'updated_at' END,
         CASE WHEN count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) > 1 THEN 'year' END
       ], lambda x: x IS NOT NULL)) AS changed_columns,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM study_records GROUP BY id HAVING count(*) >= 2"""

REFERENCES_SQL = f"WITH {_REFERENCES} SELECT * FROM references_table"

RECORDS_PER_PUBLICATION_SQL = f"""
WITH {_CURRENT}, {_REFERENCES}
SELECT c.pmid, count(*) AS record_count, c.pmid IN (SELECT pmid FROM references_table) AS has_details
FROM current_records c WHERE c.pmid NOT IN ('nan', '0') GROUP BY c.pmid"""

COVERAGE_BY_BATCH_SQL = f"""
WITH {_CURRENT},
best AS (SELECT DISTINCT SourceTermID FROM trait_mappings WHERE MappingScore >= 0.6 AND MappedTermIRI IS NOT NULL),
rows AS (
    SELECT CASE WHEN length(id) - length(replace(id, '-', '')) >= 2
                THEN array_to_string(string_split(id, '-')[1:2], '-') ELSE id END AS batch,
           id IN (SELECT SourceTermID FROM best) AS mapped
    FROM current_records)
SELECT batch, count(*) AS records, count(*) FILTER (WHERE mapped) AS mapped,
       CAST(count(*) FILTER (WHERE mapped) AS DOUBLE) / count(*) AS coverage
FROM rows GROUP BY batch"""

UNMAPPED_RECORDS_SQL = f"""
WITH {_CURRENT}
SELECT id, trait FROM current_records c
WHERE NOT EXISTS (SELECT 1 FROM trait_mappings m WHERE m.SourceTermID = c.id AND m.MappedTermIRI IS NOT NULL
                  AND m.MappingScore >= 0.6)"""

# ---- search --------------------------------------------------------------------------------
_RESULT = (
    "SourceTermID AS RecordID, SourceTerm AS RecordTrait, MappedTermLabel AS OntologyTerm, "
    "MappedTermCURIE AS OntologyTermID, MappingScore AS MappingConfidence"
)
_RESULT_COLS = "RecordID, RecordTrait, OntologyTerm, OntologyTermID, MappingConfidence"

_SEARCH_MODES = _with(f"""
req(term) AS (VALUES ('XFO:0000022'), ('XFO:0000020'), ('XFO:0000030')),
modes(mode) AS (VALUES ('exact'), ('direct_subclasses'), ('inferred_subclasses')),
matches AS (
    SELECT r.term, m.mode, r.term AS match FROM req r, modes m
    UNION SELECT r.term, 'direct_subclasses', a.Subject FROM req r JOIN asserted a ON a.Object = r.term
    UNION SELECT r.term, 'inferred_subclasses', e.Subject FROM req r JOIN entailed e ON e.Object = r.term),
results AS (
    SELECT DISTINCT x.term, x.mode, {_RESULT} FROM matches x JOIN trait_mappings t ON t.MappedTermCURIE = x.match)
""")

SEARCH_EXACT_SQL = f"SELECT DISTINCT {_RESULT} FROM trait_mappings WHERE MappedTermCURIE = 'XFO:0000022' ORDER BY RecordID"

SEARCH_DIRECT_SQL = _with(f"""
terms AS (SELECT 'XFO:0000022' AS t UNION SELECT Subject FROM asserted WHERE Object = 'XFO:0000022')
SELECT DISTINCT {_RESULT} FROM trait_mappings WHERE MappedTermCURIE IN (SELECT t FROM terms) ORDER BY RecordID""")

SEARCH_ALL_SQL = _with(f"""
terms AS (SELECT 'XFO:0000022' AS t UNION SELECT Subject FROM entailed WHERE Object = 'XFO:0000022')
SELECT DISTINCT {_RESULT} FROM trait_mappings WHERE MappedTermCURIE IN (SELECT t FROM terms) ORDER BY RecordID""")

_WORDS = "list_distinct(regexp_extract_all(lower({}), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))"
GAIN_OVER_KEYWORDS_SQL = _with(f"""
{_CURRENT.strip()},
texts AS (SELECT id, {_WORDS.format("trait")} AS words FROM current_records),
wanted AS (SELECT Subject, Object, {_WORDS.format("Object")} AS words FROM labels),
by_word AS (SELECT Subject, id FROM wanted w JOIN texts t ON len(w.words) > 0 AND list_has_all(t.words, w.words)),
below AS (SELECT Subject AS term, Subject AS match FROM labels UNION SELECT Object, Subject FROM entailed),
by_id AS (SELECT DISTINCT b.term AS Subject, c.id FROM below b JOIN trait_mappings m ON m.MappedTermCURIE = b.match
          JOIN current_records c ON c.id = m.SourceTermID),
n_id AS (SELECT Subject, count(*) AS n FROM by_id GROUP BY 1),
n_word AS (SELECT Subject, count(*) AS n FROM by_word GROUP BY 1),
n_both AS (SELECT Subject, count(*) AS n FROM by_id JOIN by_word USING (Subject, id) GROUP BY 1)
SELECT w.Subject, w.Object, coalesce(i.n, 0) AS ontology_records, coalesce(k.n, 0) AS keyword_records,
       coalesce(b.n, 0) AS both_records, coalesce(i.n, 0) - coalesce(b.n, 0) AS missed_by_keywords
FROM wanted w LEFT JOIN n_id i USING (Subject) LEFT JOIN n_word k USING (Subject) LEFT JOIN n_both b USING (Subject)""")

SEARCH_MODE_COUNTS_SQL = _SEARCH_MODES + """
SELECT r.term, m.mode, (SELECT count(*) FROM results x WHERE x.term = r.term AND x.mode = m.mode) AS result_count
FROM req r, modes m"""

EXAMPLE_QUERIES_SQL = _SEARCH_MODES + f"SELECT term, mode, {_RESULT_COLS} FROM results"

SEARCH_REQUESTS_SQL = _with(f"""
req AS (
    SELECT request_id, r.term,
           CASE WHEN NOT r.include_subclasses THEN 'exact' WHEN coalesce(r.direct_only, false) THEN 'direct_subclasses'
                ELSE 'inferred_subclasses' END AS mode
    FROM (SELECT request_id, arg_min(struct_pack(term := term, include_subclasses := include_subclasses,
                                                 direct_only := direct_only),
                                     (received_at, term, include_subclasses, direct_only)) AS r
          FROM search_requests GROUP BY request_id)),
asked AS (SELECT DISTINCT term, mode FROM req),
matches AS (
    SELECT term, mode, term AS match FROM asked
    UNION SELECT q.term, q.mode, a.Subject FROM asked q JOIN asserted a ON a.Object = q.term WHERE q.mode = 'direct_subclasses'
    UNION SELECT q.term, q.mode, e.Subject FROM asked q JOIN entailed e ON e.Object = q.term WHERE q.mode = 'inferred_subclasses'),
results AS (SELECT DISTINCT x.term, x.mode, {_RESULT} FROM matches x JOIN trait_mappings t ON t.MappedTermCURIE = x.match),
counted AS (SELECT term, mode, count(*) AS n FROM results GROUP BY ALL)
SELECT r.request_id, r.term, r.mode, coalesce(c.n, 0) AS result_count
FROM req r LEFT JOIN counted c ON c.term = r.term AND c.mode = r.mode""")

_LOOKUP = f"""
lookup AS (
    SELECT DISTINCT Subject, Object, Object AS matched_text, 'label' AS kind FROM labels
    WHERE lower({_strip('Object')}) = lower({_strip("'pancreas disease'")})
    UNION
    SELECT DISTINCT l.Subject, l.Object, s.Object, 'synonym' FROM synonyms s JOIN labels l ON l.Subject = s.Subject
    WHERE s.Object IS NOT NULL AND lower({_strip('s.Object')}) = lower({_strip("'pancreas disease'")}))"""

TERM_LOOKUP_SQL = _with(_LOOKUP + " SELECT Subject, Object, matched_text, kind FROM lookup")

SEARCH_BY_LABEL_SQL = _with(_LOOKUP + f""",
terms AS (SELECT Subject AS t FROM lookup UNION SELECT e.Subject FROM entailed e JOIN lookup l ON e.Object = l.Subject)
SELECT DISTINCT {_RESULT} FROM trait_mappings WHERE MappedTermCURIE IN (SELECT t FROM terms) ORDER BY RecordID""")

RECORDS_BY_XREF_SQL = _with(f"""
via_terms AS (SELECT DISTINCT Subject AS via FROM xrefs WHERE Object = 'MESH:D012345'),
matches AS (SELECT via, via AS match FROM via_terms UNION SELECT v.via, e.Subject FROM via_terms v JOIN entailed e ON e.Object = v.via)
SELECT {_RESULT_COLS}, min(via) AS via FROM (
    SELECT x.via, {_RESULT} FROM matches x JOIN trait_mappings t ON t.MappedTermCURIE = x.match)
GROUP BY ALL ORDER BY RecordID""")

RECORDS_BY_LOCATION_SQL = _with(f"""
located AS (SELECT Subject, DiseaseLocation FROM inherited_locations
            WHERE list_contains(string_split(DiseaseLocation, ','), 'UBERON:0000010'))
SELECT DISTINCT {_RESULT}, l.DiseaseLocation FROM trait_mappings t JOIN located l ON t.MappedTermCURIE = l.Subject
ORDER BY RecordID""")

SEARCH_WITH_PUBLICATIONS_SQL = _with(f"""
{_CURRENT.strip()},
{_REFERENCES.strip()},
terms AS (SELECT 'XFO:0000022' AS t UNION SELECT Subject FROM entailed WHERE Object = 'XFO:0000022'),
found AS (SELECT DISTINCT SourceTermID AS RecordID, MappedTermCURIE AS OntologyTermID FROM trait_mappings
          WHERE MappedTermCURIE IN (SELECT t FROM terms))
SELECT f.RecordID, f.OntologyTermID, c.pmid, r.Title, r.Journal, r.Year
FROM found f LEFT JOIN current_records c ON c.id = f.RecordID LEFT JOIN references_table r ON r.pmid = c.pmid""")

TOP_LEVEL_BRANCH_SQL = _with(f"""
branches AS (SELECT DISTINCT Subject AS branch FROM parents WHERE Parent = 'XFO:0000001'),
matches AS (SELECT branch, branch AS match FROM branches UNION SELECT b.branch, e.Subject FROM branches b JOIN entailed e ON e.Object = b.branch),
best AS ({BEST_MAPPINGS_SQL})
SELECT b.branch, l.Object AS label,
       (SELECT count(DISTINCT m.SourceTermID) FROM best m JOIN matches x ON m.MappedTermCURIE = x.match
        WHERE x.branch = b.branch) AS records
FROM branches b LEFT JOIN labels l ON l.Subject = b.branch""")

# ---- builds --------------------------------------------------------------------------------
ONTOLOGY_TABLES_SQL = _with("""
x AS (SELECT 1)
SELECT l.Subject, l.Object, l.IRI, i.DiseaseLocation FROM labels l JOIN inherited_locations i ON i.Subject = l.Subject""")

COMBINED_LABELS_SQL = _with("""
x AS (SELECT 1)
SELECT l.Subject, l.Object, l.IRI, c.acronym AS Ontology FROM labels l, ontology_catalog c""")

VERSION_INFO_SQL = """
SELECT 'SearchDB' AS Resource, '0.10.0' AS Version
UNION ALL
SELECT acronym, coalesce(version, CASE WHEN is_primary THEN (
    SELECT coalesce(max(value), '') FROM onto_statements WHERE predicate = 'owl:versionInfo' AND value IS NOT NULL) END)
FROM ontology_catalog
UNION ALL
SELECT 'Metadata', strftime(max(fetched_at), '%Y-%m-%dT%H:%M:%S') FROM study_records"""

# ---- text mapping ---------------------------------------------------------------------------
MAPPING_CANDIDATES_SQL = _with(r"""
allowed AS (
    SELECT * FROM labels
    WHERE starts_with(IRI, 'http://purl.example.org/xfo/') OR starts_with(IRI, 'http://purl.example.org/obo/MONDO')
       OR starts_with(IRI, 'http://purl.example.org/obo/HP') OR starts_with(IRI, 'http://www.example.net/ORDO')
       OR starts_with(IRI, 'http://purl.example.org/obo/DOID'))
SELECT DISTINCT IRI, Subject, Object AS text, 'label' AS kind FROM allowed
UNION
SELECT DISTINCT a.IRI, a.Subject, s.Object, 'synonym' FROM synonyms s JOIN allowed a ON a.Subject = s.Subject
WHERE s.Object IS NOT NULL""")

CLOSURE_VS_ENTAILMENT_SQL = _with("""
computed AS (SELECT Subject, Object FROM closure WHERE Object <> 'owl:Thing'),
stated AS (SELECT Subject, Object FROM entailed WHERE Object <> 'owl:Thing')
SELECT Subject, Object, 'asserted_only' AS status FROM (SELECT * FROM computed EXCEPT SELECT * FROM stated)
UNION ALL
SELECT Subject, Object, 'entailed_only' FROM (SELECT * FROM stated EXCEPT SELECT * FROM computed)""")

REQUESTS_BY_BRANCH_SQL = _with("""
branches AS (SELECT DISTINCT Subject AS branch FROM parents WHERE Parent = 'XFO:0000001'),
under AS (SELECT branch, branch AS t FROM branches UNION SELECT b.branch, e.Subject FROM branches b JOIN entailed e ON e.Object = b.branch),
req AS (
    SELECT request_id, arg_min(term, (received_at, term, include_subclasses, direct_only)) AS term,
           arg_min(requested_at, (received_at, term, include_subclasses, direct_only)) AS requested_at
    FROM search_requests GROUP BY request_id),
counted AS (
    SELECT date_trunc('month', r.requested_at) AS month, u.branch, count(DISTINCT r.request_id) AS requests
    FROM req r JOIN under u ON r.term = u.t GROUP BY ALL)
SELECT c.month, c.branch, l.Object AS label, c.requests FROM counted c LEFT JOIN labels l ON l.Subject = c.branch""")

MAPPINGS_BY_BRANCH_SQL = _with("""
branches AS (SELECT DISTINCT Subject AS branch FROM parents WHERE Parent = 'XFO:0000001'),
under AS (SELECT branch, branch AS t FROM branches UNION SELECT b.branch, e.Subject FROM branches b JOIN entailed e ON e.Object = b.branch),
counted AS (
    SELECT date_trunc('month', m.mapped_at) AS month, u.branch, count(DISTINCT m.SourceTermID) AS records
    FROM trait_mappings m JOIN under u ON m.MappedTermCURIE = u.t GROUP BY ALL)
SELECT c.month, c.branch, l.Object AS label, c.records FROM counted c LEFT JOIN labels l ON l.Subject = c.branch""")
