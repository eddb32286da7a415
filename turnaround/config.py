"""Settings of the discharge report, kept in one frozen object.

The codes and phrases below are the ones the hospital's discharge report
uses to decide which visits and which orders count:

* a visit counts when its status code is ``2`` or ``3`` (completed stays),
  its care type is ``I`` (inpatient) and its disposition starts with ``A``
  (discharged alive);
* an order counts as a discharge order when the first 19 characters of its
  upper-cased name, trailing blanks removed, read ``DISCHARGE PATIENT``, and
  its upper-cased status, trailing blanks removed, is one of the four
  accepted codes ``AUC1``, ``AUC3``, ``COMP``, ``AUA2``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportConfig:
    # visit tests
    visit_statuses: tuple[str, ...] = ("2", "3")
    care_types: tuple[str, ...] = ("I",)
    alive_prefix: str = "A"
    # discharge order tests: name compared over a fixed width, case-blind
    order_phrase: str = "DISCHARGE PATIENT"
    order_name_width: int = 19
    order_statuses: tuple[str, ...] = ("AUC1", "AUC3", "COMP", "AUA2")
    # message addressing
    sender: str = "Discharge Reports <reports@example.org>"
    always_to: str = "discharge-audit@example.org"
    content_type: str = "text/html;charset=utf-8"
    # rendering
    escape_html: bool = True
    null_text: str = "None"
    # minutes: "exact" elapsed minutes, or "estimated" 30-day-month calendar minutes
    minutes: str = "exact"
    header_titles: tuple[str, ...] = field(
        default=(
            "Station", "Bed", "Service", "MRN", "First Name", "Last Name", "Attending",
            "Order Date", "Order Time", "Discharge Date", "Discharge Time",
            "Order to Discharge Minutes", "Length of Stay",
        )
    )


DEFAULT = ReportConfig()
