import pytest

from carepanel.sources.dictionary import (
    InvalidDictionary, Item, read_dictionary_files, validate_dictionary, write_dictionary_files)


def _valid():
    names = ["TemperatureF", "TemperatureC", "PH_A"] + [f"S{i}" for i in range(45)]
    items = [Item("state", i + 1, 1000 + i, a) for i, a in enumerate(names)]
    items += [Item("action", 1, 1, "NaCl_0_9%"), Item("action", 2, 2, "Dextrose_5%"),
              Item("action", 3, 3, "Norepinephrine")]
    return items


def test_valid_dictionary_orders_lists():
    d = validate_dictionary(_valid())
    assert [i.ordinal for i in d.state] == list(range(1, 49))
    assert [i.abbr for i in d.fluids()] == ["NaCl_0_9%", "Dextrose_5%"]
    assert [i.abbr for i in d.drugs()] == ["Norepinephrine"]


@pytest.mark.parametrize("change", [
    lambda items: items[:-4] + items[-3:],                                  # 47 state items
    lambda items: [Item(i.list_name, 50 if i.ordinal == 2 and i.list_name == "state"
                        else i.ordinal, i.itemid, i.abbr) for i in items],  # ordinal gap
    lambda items: items + [Item("action", 4, 1000, "Other")],               # repeated id
    lambda items: [Item(i.list_name, i.ordinal, i.itemid,
                        "temperatureF" if i.abbr == "TemperatureF" else i.abbr)
                   for i in items],                                          # case counts
    lambda items: [i for i in items if i.abbr != "Dextrose_5%"],             # missing fluid
])
def test_invalid_dictionary_fails(change):
    with pytest.raises(InvalidDictionary):
        validate_dictionary(change(_valid()))


def test_files_bring_every_text_back_in_order(spark, tmp_path):
    odd = ['a "b", c', "", " x ", "line\r\nbreak", "é %", "Item", 'q""', "\\"]
    rows = [(name, i + 1, 1000 * k + i, f"{odd[i % len(odd)]}")
            for k, name in enumerate(["state", "action", "other list"]) for i in range(300)]
    labels = spark.createDataFrame(rows, "list_name string, ordinal int, itemid long, abbr string")
    write_dictionary_files(labels, str(tmp_path / "short"))
    # As for lists too long for one task: several tasks write and read each of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_dictionary_files(labels, str(tmp_path / "long"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = {k: len(list((tmp_path / k).glob("*/*.csv"))) for k in ("short", "long")}
    assert files["short"] == 3 and files["long"] > 3
    for k in files:
        back = read_dictionary_files(spark, str(tmp_path / k))
        assert sorted(map(tuple, back.collect())) == sorted(rows)
