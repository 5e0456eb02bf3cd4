"""Declared rules of the library's operational schema.

Each table's contract lists its columns and types, the columns that may not
be NULL, its primary key, unique columns, references, allowed values, row
checks, text widths, stored decimal types and defaults. Parquet tables do not
enforce any of these, so the audits in :mod:`bibliotheca.operators.audits`
check them over whole tables before anything is published, and the schema
evolution helpers record changes here (a new column, a wider limit).
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ("id",)
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str], ...] = ()          # (column, parent table); parent key is id
    domains: tuple[tuple[str, tuple[str, ...]], ...] = ()
    checks: tuple[tuple[str, str], ...] = ()                 # (rule name, SQL predicate that must hold)
    widths: tuple[tuple[str, int], ...] = ()                 # text columns: max characters
    amounts: tuple[tuple[str, int, int], ...] = ()           # (column, precision, scale) of the stored type
    defaults: tuple[tuple[str, object], ...] = ()            # constant, or "as_of" for the run date
    comments: tuple[tuple[str, str], ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def has_id(self) -> bool:
        return "id" in self.column_names

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "TableContract":
        frozen = lambda x: tuple(frozen(y) for y in x) if isinstance(x, list) else x
        return cls(**{name: frozen(value) for name, value in json.loads(text).items()})

    def width(self, column: str) -> int | None:
        return dict(self.widths).get(column)

    def with_width(self, column: str, limit: int) -> "TableContract":
        """A copy of the contract with a new length limit for ``column``."""
        widths = tuple((c, limit if c == column else n) for c, n in self.widths)
        if column not in dict(self.widths):
            widths += ((column, limit),)
        return replace(self, widths=widths)

    def with_column(self, column: str, data_type: str, comment: str | None = None,
                    width: int | None = None) -> "TableContract":
        """A copy of the contract with a new nullable column appended."""
        if column.lower() in {c.lower() for c in self.column_names}:
            raise ValueError(f"column {column} already exists in {self.name}")
        out = replace(self, columns=self.columns + ((column, data_type),))
        if comment:
            out = replace(out, comments=out.comments + ((column, comment),))
        if width:
            out = out.with_width(column, width)
        return out


STATUS_ACTIVE = ("active", "inactive")

CONTRACTS: dict[str, TableContract] = {
    "authors": TableContract(
        "authors",
        (("id", "bigint"), ("name", "string"), ("place_of_birth", "string"), ("nationality", "string"),
         ("birth_date", "date"), ("death_date", "date"), ("website", "string"), ("goodreads_url", "string")),
        not_null=("id", "name"),
        widths=(("name", 150), ("place_of_birth", 150), ("nationality", 100), ("website", 255),
                ("goodreads_url", 255))),
    "books": TableContract(
        "books",
        (("id", "bigint"), ("title", "string"), ("isbn", "string"), ("original_language", "string")),
        not_null=("id", "title"), unique=("isbn",),
        widths=(("title", 255), ("isbn", 20), ("original_language", 50))),
    "book_authors": TableContract(
        "book_authors", (("book_id", "bigint"), ("author_id", "bigint")),
        not_null=("book_id", "author_id"), primary_key=("book_id", "author_id"),
        foreign_keys=(("book_id", "books"), ("author_id", "authors"))),
    "editions": TableContract(
        "editions",
        (("id", "bigint"), ("book_id", "bigint"), ("publisher", "string"), ("release_year", "smallint"),
         ("page_count", "int"), ("language", "string"), ("replacement_cost", "decimal(18,2)")),
        not_null=("id", "book_id", "publisher", "release_year", "language", "replacement_cost"),
        foreign_keys=(("book_id", "books"),),
        widths=(("publisher", 150), ("language", 50)),
        amounts=(("replacement_cost", 8, 2),)),
    "copies": TableContract(
        "copies",
        (("id", "bigint"), ("edition_id", "bigint"), ("inventory_code", "string"), ("status", "string"),
         ("acquired_at", "date"), ("physical_location", "string")),
        not_null=("id", "edition_id", "inventory_code", "status", "acquired_at"),
        unique=("inventory_code",), foreign_keys=(("edition_id", "editions"),),
        domains=(("status", ("available", "loaned", "damaged")),),
        widths=(("inventory_code", 30), ("status", 20), ("physical_location", 50)),
        defaults=(("status", "available"),)),
    "users": TableContract(
        "users",
        (("id", "bigint"), ("name", "string"), ("registered_at", "date"), ("status", "string"),
         ("birth_date", "date"), ("email", "string"), ("phone", "string")),
        not_null=("id", "name", "registered_at", "status"), unique=("email",),
        domains=(("status", STATUS_ACTIVE),),
        widths=(("name", 150), ("status", 20), ("email", 150), ("phone", 18)),
        defaults=(("registered_at", "as_of"), ("status", "active"))),
    "librarians": TableContract(
        "librarians",
        (("id", "bigint"), ("name", "string"), ("hired_at", "date"), ("status", "string"),
         ("email", "string"), ("role", "string")),
        not_null=("id", "name", "hired_at", "status"), unique=("email",),
        domains=(("status", STATUS_ACTIVE),),
        widths=(("name", 150), ("status", 20), ("email", 150), ("role", 50)),
        defaults=(("hired_at", "as_of"), ("status", "active"))),
    "loans": TableContract(
        "loans",
        (("id", "bigint"), ("copy_id", "bigint"), ("user_id", "bigint"), ("librarian_id", "bigint"),
         ("loan_date", "date"), ("due_date", "date"), ("returned_at", "date")),
        not_null=("id", "copy_id", "user_id", "librarian_id", "loan_date", "due_date"),
        foreign_keys=(("copy_id", "copies"), ("user_id", "users"), ("librarian_id", "librarians")),
        checks=(("due_after_loan", "due_date >= loan_date"),),
        defaults=(("loan_date", "as_of"),)),
    "penalties": TableContract(
        "penalties",
        (("id", "bigint"), ("loan_id", "bigint"), ("reason", "string"), ("issued_at", "date"),
         ("base_fee", "decimal(8,2)"), ("total_fee", "decimal(8,2)"), ("paid", "boolean"), ("paid_at", "date")),
        not_null=("id", "loan_id", "reason", "issued_at", "base_fee", "paid"),
        foreign_keys=(("loan_id", "loans"),),
        checks=(("paid_has_fee", "paid = false OR (paid_at IS NOT NULL AND total_fee IS NOT NULL)"),),
        widths=(("reason", 150),),
        amounts=(("base_fee", 8, 2), ("total_fee", 8, 2)),
        defaults=(("issued_at", "as_of"), ("paid", False))),
}

#: Users' phone limit before it was widened to hold '+57 3001234567'.
USERS_PHONE_OLD_WIDTH = 10
