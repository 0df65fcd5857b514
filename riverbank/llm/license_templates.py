"""Wording of common licence notices, by label.

``PHRASES`` name a licence by themselves wherever their words stand in a row.
``NOTICES`` are the usual opening or grant paragraphs, which texts quote with small changes. Words in braces, up to three
in a row, tell a notice from those of similar licences, so they must stand in a quotation as they are.
"""


def _gnu(name: str, version: str, work: str = "program") -> str:
    return (
        f"this {work} is free software you can redistribute it and or modify it under the terms of the {name} public "
        f"license as published by the free software foundation either {version} the license or at your option any later version"
    )


def _creative_commons(name: str) -> str:
    return f"this work is licensed under a creative {name} 0 international license"


PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

NOTICES = {
    "all-rights-reserved": "all rights reserved",
    "gpl": "licensed under the gnu general public license",
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software"
    ),
    "apache-2": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
        "license you may obtain a copy of the license at http www apache org licenses license 2 0"
    ),
    "gpl-2": _gnu("{gnu general}", "{version 2 of}"),
    "gpl-3": _gnu("{gnu general}", "{version 3 of}"),
    "lgpl-2.1": _gnu("{gnu lesser general}", "{version 2 1} of", "library"),
    "lgpl-3": _gnu("{gnu lesser general}", "{version 3 of}", "library"),
    "agpl-3": _gnu("{gnu affero general}", "{version 3 of}"),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met redistributions of source code must retain the above copyright notice"
    ),
    "mpl-2": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at http mozilla org mpl 2 0"
    ),
    "cc-by": _creative_commons("{commons attribution 4}"),
    "cc-by-sa": _creative_commons("commons {attribution sharealike 4}"),
    "cc-by-nd": _creative_commons("commons {attribution noderivatives 4}"),
    "cc-by-nc": _creative_commons("commons {attribution noncommercial 4}"),
    "cc-by-nc-sa": _creative_commons("commons attribution {noncommercial sharealike 4}"),
    "cc-by-nc-nd": _creative_commons("commons attribution {noncommercial noderivatives 4}"),
}
