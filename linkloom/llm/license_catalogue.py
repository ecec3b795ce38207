"""Known licences and notices, as DataFrames with `license_id` and either `text` or `digest`."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    printf,
    regexp_replace,
    split,
    struct,
)

# Licence aliases used in notices, keyed by SPDX identifier.
_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "0BSD": ["BSD Zero Clause"],
    "Zlib": ["zlib"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "CC0-1.0": ["CC0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
}

# Templates for common one-line notices. `%s` is a placeholder for a licence name or identifier.
_NOTICES = [
    "SPDX-License-Identifier: %s",
    "License: %s",
    *(
        f"{subject}{verb} under {name}"
        for subject in ("", "This work is ", "This project is ")
        for verb in ("licensed", "released", "distributed")
        for name in ("%s", "the %s", "the %s License", "a %s License")
    ),
]

# Templates for the optional title that precedes a licence text.
_TITLES = ["", "%s License", "The %s License", "The %1$s License (%1$s)"]

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The `canonical_digest` of each long licence as published. Where there is a second entry, it covers
# the text up to "END OF TERMS AND CONDITIONS", since many copies omit the instructions that follow.
_LONG_LICENSE_DIGESTS = [
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    ("CC0-1.0", "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f"),
    (
        "GFDL-1.2-only",
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    (
        "GFDL-1.3-only",
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    (
        "GPL-2.0-only",
        "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68",
    ),
    (
        "GPL-2.0-only",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    (
        "GPL-3.0-only",
        "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1",
    ),
    (
        "GPL-3.0-only",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ),
    (
        "LGPL-2.1-only",
        "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c",
    ),
    (
        "LGPL-2.1-only",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-3.0-only",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    ("MPL-1.1", "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
]


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return full texts of short licences, with and without titles, and common licence notices."""
    texts_by_id = {
        resource.name.removesuffix(".txt"): resource.read_text(encoding="utf-8")
        for resource in (files(__package__) / "license_texts").iterdir()
    }
    entries = [
        _build_catalogue_entry(ALL_RIGHTS_RESERVED, [""], ["All rights reserved."])
    ]
    for license_id, names in _NAMES.items():
        entries.append(
            _build_catalogue_entry(license_id, [license_id, *names], _NOTICES)
        )
        if license_id in texts_by_id:
            entries.append(
                _build_catalogue_entry(
                    license_id, [license_id, *names], _TITLES, texts_by_id[license_id]
                )
            )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*entries)))
        .withColumn("name", explode("names"))
        .withColumn("wording", explode(split("wordings", "\n")))
        .select(
            "license_id",
            concat_ws("\n", printf("wording", "name"), "body").alias("text"),
        )
    )


def built_in_digests(spark: SparkSession) -> DataFrame:
    """Return precomputed digests for common long licences, whose texts are not bundled."""
    entries = (struct(*map(lit, entry)) for entry in _LONG_LICENSE_DIGESTS)
    digests = spark.range(1, numPartitions=1).select(inline(array(*entries)))
    return digests.toDF("license_id", "digest")


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read licences from a directory of `<license id>.txt` files, such as the SPDX list."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(directory, wholetext=True).select(
        license_id.alias("license_id"), col("value").alias("text")
    )


def _build_catalogue_entry(
    license_id: str, names: list[str], templates: list[str], body: str = ""
) -> Column:
    """Build a struct that later expands to every template and name combination, followed by `body`."""
    return struct(
        lit(license_id).alias("license_id"),
        lit(names).alias("names"),
        lit("\n".join(templates)).alias("wordings"),
        lit(body).alias("body"),
    )
