"""Duplicate catalogue entries and the conversion of quoted CSV files."""

import pytest

from reelstats.operators.movies import duplicate_entries
from reelstats.plans import movie_reports, movie_reports_sql
from reelstats.plans.csv_release import convert_csv_release

from .conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_duplicates_match_sql(spark, folder):
    assert_matches_sql(movie_reports.duplicate_movie_entries(spark, data_dir(folder)),
                       movie_reports_sql.DUPLICATE_MOVIE_ENTRIES_SQL, data_dir(folder))


def test_duplicates_of_written_out_titles(spark):
    titles = {9: "Café  Noir (1990)", 4: " CAFÉ NOIR\t(1990)", 5: "Café Noir (1991)", 6: "Café Noir", 3: "café noir ",
              7: "Cafe Noir (1990)", 1: "(1990)", 2: " (1990)", 8: "Café Noir, The (1990)"}
    movies = spark.createDataFrame(list(titles.items()), "movie_id bigint, raw_title string")
    assert dict(map(tuple, duplicate_entries(movies).collect())) == {9: 4, 4: 4, 5: 5, 6: 3, 3: 3, 7: 7, 1: 1, 2: 2, 8: 8}


def test_csv_records_become_lines(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n1," Say ""hi"", you (1990)",Comedy|Drama\n2,"two\nlines",War\n3,a:,b\n4,a::b,c\n5,,\n'
        '6,back\\slash \\"x,War \n7,"cr\rhere",x\n8,"""",:d\n1," Say ""hi"", you (1990)",Comedy|Drama\n', newline="")
    (tmp_path / "ratings.csv").write_text('userId,movieId,rating,timestamp\n1,2,4.0,99\n1,2,,\n1,2,3.5,7\n"1","2","10.0","8"\n')
    out = str(tmp_path / "out")
    convert_csv_release(spark, str(tmp_path / "movies.csv"), str(tmp_path / "ratings.csv"), out)
    lines = {name: sorted(row[0] for row in spark.read.text(f"{out}/{name}").collect()) for name in ("movies", "ratings")}
    assert lines["movies"] == sorted(['1:: Say "hi", you (1990)::Comedy|Drama'] * 2 + ["5::::", '6::back\\slash \\"x::War ', '8::":::d'])
    assert lines["ratings"] == ["1::2::10::8", "1::2::3.5::7", "1::2::4::99", "1::2::::"]
    assert {row["movieId"] for row in spark.read.parquet(f"{out}/movies-rejects").collect()} == {"2", "3", "4", "7"}
    with pytest.raises(FileExistsError):
        convert_csv_release(spark, str(tmp_path / "movies.csv"), str(tmp_path / "ratings.csv"), out)
