"""Corpus jobs of ``(spark, tables_dir)``: each applies one operator to a whole stored table.

The operators return texts, ids, spans and files; the jobs reduce them to digests and counts, one
row per document or page, which are cheap to store and compare between runs.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import byte_bpe, chat_format, decontaminate, license_scan, main_text, merkle, neighbours, packing, simhash, token_files, toxicity, vector_codes, warc
from arenaflow.session import new_output_dir
from arenaflow.llm.common import read_documents, stored, tokenizer_file


def byte_bpe_digests(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes they decode to."""
    vocabulary = byte_bpe.read_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    coded = byte_bpe.decode(byte_bpe.encode(documents, vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """Rows that no model may learn labels from: a third, by a checksum of the document's id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    """The model learnt from the labels of the rows that are not held out."""
    return toxicity.fit(docs, read_documents(spark, tables_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, documents, tables_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(read_documents(spark, tables_dir), shingle_words=3, radius=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat passages of which benchmark items."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    found = decontaminate.find_passages(documents, read_documents(spark, tables_dir, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda item: item.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where the ids of every document start in the stored token files, how many they are, and their checksum."""
    path = new_output_dir(spark, "tokens")
    vocabulary = tokenizer_file("word_bpe_49k.json", tokenizers)
    token_files.write_token_files(read_documents(spark, tables_dir), path, vocabulary, end_id=2)
    counted = token_files.read_token_files(spark, path).select(
        "doc_id", "place", F.size("ids").cast("long").alias("n_tokens"), token_files.ids_checksum("ids").alias("ids_crc32"))
    return token_files.with_offsets(counted).select("doc_id", "start", "n_tokens", "ids_crc32")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, copies as revisits, and lists the records as they were stored."""
    path = new_output_dir(spark, "archive")
    warc.write_archive(warc.page_records(read_documents(spark, tables_dir, "pages")), path)
    return archived_pages(spark, path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive of pages: responses measured by their stored payload, revisits from their headers."""
    page_id = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    responses = warc.read_archive(spark, path).where("record_type = 'response'").withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")}).drop("payload")
    revisits = warc.read_archive(spark, path, payload=False).where("record_type = 'revisit'")
    return responses.unionByName(revisits).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text.extract_text(read_documents(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations given as rows (conv_id, turn, role, text) and digests what reads back from them."""
    formatted = chat_format.format_turns(chat_format.gather_turns(turns)).select(
        "conv_id", chat_format.read_turns("formatted").alias("turns"), chat_format.loss_text("segments").alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return formatted.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                            F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                            "formatted_chars")


def license_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document names a licence, and which licences and notices it carries."""
    found = license_scan.scan(read_documents(spark, tables_dir).select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places.start").cast("long").alias("first_word"),
                        F.array_max("places.start").cast("long").alias("last_word"),
                        joined(F.col("places.label")).alias("base_labels"),
                        joined(F.concat("places.label", "notices")).alias("labels"), "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return neighbours.nearest(read_documents(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    pieces = packing.encode_pieces(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json", tokenizers),
                                   end_id=0, capacity=2048)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", token_files.ids_checksum("ids").alias("ids_crc32")), 2048)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a Merkle manifest, and whether it still fits after some lengths were tampered with."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    digest = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaves = read_documents(spark, tables_dir).select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
        F.when(tampered & F.col("n_chars").isNotNull(), digest(F.col("n_chars") + 1)).alias("tampered"))
    return merkle.manifest(leaves, "lang", "doc_id", replacement="tampered").select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code of every vector, its error, and the error of all vectors with its label."""
    coded, codebooks = vector_codes.compress(read_documents(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = stored(coded.withColumn("label", F.struct("label")), "codes")  # a struct is never null itself, so null labels join
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    entries = ",".join(str(component) for book in codebooks for component in book.ravel().tolist())
    return coded.join(by_label, "label").select(
        "vec_id", F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))
