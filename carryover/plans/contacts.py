"""Build contact rows and the address details that reference them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from carryover.operators.filters import keep_present
from carryover.operators.joins import pair_by_rank
from carryover.operators.ordering import assign_next_ids
from carryover.operators.reshape import unpivot_typed
from carryover.plans.geography import find_place
from carryover.plans.stamps import stamp_audit
from carryover.schema import CONTACT_TYPES


def new_contacts(
    customers: DataFrame, resolved: DataFrame, existing_contacts: DataFrame
) -> DataFrame:
    """Return one contact per non-null contact field of each resolved customer, with ids by login order, then type.

    Contacts are not deduplicated, and an empty guardian still produces one. Only the customers are sorted;
    the unpivot preserves their order.
    """
    person_ids = keep_present(resolved, "idpessoa").selectExpr(
        "src_row", "login_order", "idpessoa"
    )
    id_columns = ["src_row", "login_order", "idpessoa", "city", "neighbourhood"]
    sorted_customers = (
        customers.join(person_ids, "src_row")
        .repartitionByRange("login_order")
        .sortWithinPartitions("login_order")
    )
    contacts = unpivot_typed(
        sorted_customers, id_columns, CONTACT_TYPES, "idformacntt", "referencia"
    )
    return assign_next_ids(existing_contacts, contacts, order=())


def contact_rows(
    contacts: DataFrame, places: DataFrame, cities: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the new `pessxformacntt` rows, each linked to the first city that matches the customer's city by name."""
    return stamp_audit(
        find_place(contacts, "city", places, cities), run_time, changed=False
    )


def attach_addresses(
    contacts: DataFrame, existing_contacts: DataFrame, existing_addresses: DataFrame
) -> DataFrame:
    """Attach each new address to the person's first contact that has no address details yet.

    That contact may be of any type, and is often a phone. `address_contact` is the address's own contact id.
    """
    addresses = contacts.filter(f"idformacntt = {CONTACT_TYPES['address']}").selectExpr(
        "src_row", "idpessoa", "neighbourhood", "idpessxformacntt AS address_contact"
    )
    contact_exprs = (
        "idpessoa",
        "idpessxformacntt AS attached_contact",
        "idformacntt AS attached_type",
    )
    without_address = keep_present(existing_contacts, "idpessoa").join(
        existing_addresses, "idpessxformacntt", "left_anti"
    )
    available_contacts = without_address.selectExpr(
        *contact_exprs, "true AS attached_is_existing"
    ).unionByName(contacts.selectExpr(*contact_exprs, "false AS attached_is_existing"))
    return pair_by_rank(
        addresses,
        available_contacts,
        ["idpessoa"],
        ["address_contact"],
        ["attached_contact"],
    )


def address_rows(
    addresses: DataFrame, places: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Build the new `endereco` rows. The neighbourhood lookup is case-insensitive, and no postcode is stored."""
    with_neighbourhood = find_place(
        addresses, "neighbourhood", places, neighbourhoods, ignore_case=True
    )
    return with_neighbourhood.selectExpr(
        "attached_contact AS idpessxformacntt", "idbairro"
    )
