SELECT split, PotentialFraud, count(*) AS providers,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM provider_labels GROUP BY split, PotentialFraud
