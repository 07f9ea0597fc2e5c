"""The command line runs the refresh and the CSV-folder ingest."""

from __future__ import annotations

from dosemart.__main__ import main
from tests.conftest import tables


def test_ingest_command_on_csv_folder(spark, tmp_path, capsys):
    # A made-up stock file landed in its feed's folder.
    (tmp_path / "landing" / "stock").mkdir(parents=True)
    (tmp_path / "landing" / "stock" / "s.csv").write_bytes(
        b"code_departement,departement,raison_sociale,libelle_pui,finess,type_de_vaccin,"
        b"nb_ucd,nb_doses,date\n01,Ain,X,Y,010000001,ARNm,1,2,2022-01-03\n")
    main(["ingest", "--landing", str(tmp_path / "landing"), "--work", str(tmp_path / "work"),
          "--csv"])
    assert "loaded" in capsys.readouterr().out
