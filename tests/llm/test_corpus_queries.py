"""The jobs over a folder of tables give the columns and facts that their users rely on."""

import hashlib
import zlib

import pytest

from sensorium.llm import (decontaminate, neighbours, personal_data, phrases, pieces, quality, ranked_search, simhash,
                           token_counts, token_files, toxicity)
from sensorium.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").collect()}


def test_groups_are_named_by_their_smallest_document(spark, small, texts):
    rows = simhash.document_groups(spark, small).collect()
    assert {r.doc_id for r in rows} == texts.keys() and len(rows) == len(texts)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert all(len(r.fingerprint) == 16 for r in rows)
    near = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4} for i in prints}
    for r in rows:
        reached, new = set(), {r.doc_id}
        while new:
            reached |= new
            new = set().union(*(near[i] for i in new)) - reached
        assert r.component_id == min(reached)


def test_counts_and_files_cover_every_document(spark, small, texts):
    counted = {r.doc_id: r for r in token_counts.count_document_tokens(spark, small, limit=300).collect()}
    assert {i: len(text.encode()) for i, text in texts.items()} == {i: r.n_bytes for i, r in counted.items()}
    assert all(r.over_limit == (r.n_tokens > 300) for r in counted.values())
    assert len({r.over_limit for r in counted.values()}) == 2
    files = sorted(token_files.token_file_checksums(spark, small).collect())
    assert [r.doc_id for r in files] == sorted(texts)
    assert [r.start for r in files] == [sum(r.n_tokens for r in files[:i]) for i in range(len(files))]
    assert pieces.document_pieces(spark, small).count() == len(texts)


def test_held_out_documents_are_marked(spark, small, texts):
    for job, parts, own in ((toxicity.document_toxicity, 5, 0), (quality.document_quality, 3, 1)):
        rows = job(spark, small).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % parts == own for i in texts}
        assert all(r.predicted == (r.score >= 0.5) for r in rows)


def test_plain_finds_have_their_digest(spark, small, texts):
    for r in personal_data.personal_data_in_documents(spark, small).collect():
        if not r.n_disguised:
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_searches_cover_their_queries(spark, small):
    items = {r.item_id for r in read_table(spark, small, "benchmark").collect()}
    leaks = decontaminate.leaks_in_documents(spark, small).collect()
    assert leaks and {r.item_id for r in leaks} <= items
    ranked = ranked_search.documents_for_items(spark, small).collect()
    best = {r.item_id: r.doc_id for r in ranked if r.rank == 1}
    whole = [r for r in leaks if r.containment == 1]
    assert best.keys() == items and sum(best[r.item_id] == r.doc_id for r in whole) > len(whole) / 2
    found = neighbours.embedding_neighbours(spark, small).collect()
    vectors = [r.vec_id for r in read_table(spark, small, "embeddings").collect()]
    assert len(found) == 10 * sum(i % 100 == 0 for i in vectors)
    assert phrases.document_collocations(spark, small).where("a < 10 or rank > 2000").count() == 0


def test_the_pipeline_keeps_clean_documents(spark, small, texts):
    import corpus_pipeline

    kept = corpus_pipeline.run(spark, small).collect()
    assert len({r.doc_id for r in kept}) == len(kept) > len(texts) / 2
    leaked = {r.doc_id for r in decontaminate.leaks_in_documents(spark, small).collect()}
    assert not leaked & {r.doc_id for r in kept}


def test_the_stage_report_adds_up(spark, small, texts):
    import corpus_pipeline

    rows = corpus_pipeline.stage_report(spark, small).collect()
    totals = [sum(r.documents for r in rows if r.stage_number == i) for i in range(6)]
    assert totals[0] == len(texts) and totals == sorted(totals, reverse=True) and totals[-1] > 0
    assert sum(r.bytes for r in rows if r.stage == "documents") == sum(len(text.encode()) for text in texts.values())
