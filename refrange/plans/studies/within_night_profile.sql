WITH named AS (
    SELECT import_guid, detector_identity, preferred_taxon AS species, hour(pass_time::TIME)::INT AS hour, night,
           number_of_bats, count(DISTINCT night) OVER (PARTITION BY import_guid, detector_identity) AS nights_surveyed,
           sum(number_of_bats) OVER (PARTITION BY import_guid, detector_identity, preferred_taxon) AS all_hours
    FROM ({{_nightly_passes}}) p JOIN taxa ON taxa.id = p.taxa_taxon_list_id
)
SELECT import_guid, detector_identity, species, hour, sum(number_of_bats)::BIGINT AS bats,
       count(DISTINCT night) AS nights_active, nights_surveyed, bats / nights_surveyed AS bats_per_night,
       bats / nullif(all_hours, 0) AS share
FROM named
GROUP BY import_guid, detector_identity, species, hour, nights_surveyed, all_hours
