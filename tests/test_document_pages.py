from tessera.sources.files import form_feed_pages, read_document_pages


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(1200):
        (tmp_path / f"{i}.txt").write_text(f"first {i}\f\flast")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")  # a partition for each file
    try:
        pages = read_document_pages(spark, str(tmp_path), form_feed_pages)
        assert pages.rdd.getNumPartitions() < 100
        found = {(r.source.rsplit("/", 1)[1], r.page, r.text) for r in pages.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(f"{i}.txt", p, t) for i in range(1200) for p, t in ((1, f"first {i}"), (2, ""), (3, "last"))}
