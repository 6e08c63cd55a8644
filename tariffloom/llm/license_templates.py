"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text and its label. ``tolerance`` is the fraction of words that may differ."""

    label: str
    text: str
    tolerance: float = 0.0


# Common names of four license families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names of specific versions and variants, plus "All rights reserved", which grants no license.
VARIANT_NAMES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Grant clauses of common licenses, fuzzy-matched because authors reflow and reword them.
NOTICES = (
    Template(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        tolerance=0.2,
    ),
    Template(
        "apache-notice",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        tolerance=0.2,
    ),
    Template(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        tolerance=0.2,
    ),
    Template(
        "bsd-notice",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        tolerance=0.2,
    ),
    Template(
        "isc-notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        tolerance=0.2,
    ),
    Template(
        "unlicense-notice",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
        tolerance=0.2,
    ),
)

TEMPLATES = FAMILY_NAMES + VARIANT_NAMES + NOTICES
