SELECT row_number() OVER (ORDER BY count(*) DESC, email_domain)::INT AS place, email_domain, count(*) AS shopper_count
FROM (SELECT split_part(email, '@', 2) AS email_domain FROM shoppers WHERE contains(email, '@'))
GROUP BY email_domain
QUALIFY place <= 5
