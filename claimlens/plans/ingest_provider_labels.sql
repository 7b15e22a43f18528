SELECT Provider, CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END::INT AS PotentialFraud, split
FROM provider_labels
