SELECT *, try_strptime(
    regexp_extract(object_key, '/year=\d{4}/month=\d{2}/day=\d{2}/'), '/year=%Y/month=%m/day=%d/'
)::DATE AS folder_date
FROM announced
