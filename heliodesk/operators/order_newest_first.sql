-- The n newest report rows, ranked. Measures are ordered rounded to 6 places, because each
-- group's copy of a row is summed separately here and copies may differ in the last bit.
SELECT *, row_number() OVER (
    ORDER BY epoch DESC NULLS LAST, plant COLLATE "binary" ASC NULLS LAST,
             "group" COLLATE "binary" ASC NULLS LAST, fk_id_plant ASC NULLS LAST,
             assignee_name COLLATE "binary" ASC NULLS LAST, creation_date ASC NULLS LAST,
             closind_date ASC NULLS LAST, planned_date ASC NULLS LAST, planned_to ASC NULLS LAST,
             inverter_name COLLATE "binary" ASC NULLS LAST, comment ASC NULLS LAST,
             reason_code COLLATE "binary" ASC NULLS LAST, description COLLATE "binary" ASC NULLS LAST,
             round(irradiation_validated, 6) ASC NULLS LAST, round(capacity_operational, 6) ASC NULLS LAST,
             round(pr_operational, 6) ASC NULLS LAST, round(energy_validated, 6) ASC NULLS LAST) AS rank
FROM (${report}) r
QUALIFY rank <= ${n}
